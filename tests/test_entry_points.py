"""Connection settings and the command-line load."""

import pytest

from starwright.__main__ import build_parser, main
from starwright.sources.jdbc import connection_settings
from tests.conftest import data_dir


def test_settings_from_environment():
    # Made-up credentials for the test.
    env = {"host": "db.example", "port": "5432", "user": "etl", "password": "not-a-secret", "db": "rentals",
           "dbtype": "postgresql"}
    assert connection_settings(env) == {"url": "jdbc:postgresql://db.example:5432/rentals", "user": "etl",
                                        "password": "not-a-secret"}
    with pytest.raises(KeyError):
        connection_settings({"host": "x"})


def test_settings_from_config_section(tmp_path):
    # Made-up credentials for the test.
    ini = tmp_path / "database.ini"
    ini.write_text("[postgresql]\nhost=db.example\nport=5433\nuser=etl\npassword=not-a-secret\ndatabase=dw\n")
    assert connection_settings(config_path=str(ini), section="postgresql")["url"] == \
        "jdbc:postgresql://db.example:5433/dw"
    with pytest.raises(KeyError):
        connection_settings(config_path=str(ini), section="missing")


def test_command_line_load_and_restart(spark, scratch_dir, capsys):
    args = ["load", "--sources", data_dir("sf0.001"), "--warehouse", scratch_dir + "/wh"]
    assert main(args, spark) == 0
    first = capsys.readouterr().out
    assert main(args + ["--restart"], spark) == 0
    assert capsys.readouterr().out == first
    names = [line.split("\t")[0] for line in first.strip().splitlines()]
    assert names == ["dim_customer", "dim_staff", "dim_film", "dim_date", "dim_store", "fact_rental"]


def test_command_line_load_into_a_bucketed_catalog(spark, capsys):
    args = ["load", "--sources", data_dir("sf0.001"), "--catalog", "cli_test", "--bucket-fact-by-store", "4"]
    assert main(args, spark) == 0
    out = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert int(out["fact_rental"]) == spark.table("cli_test.fact_rental").count()
    detail = spark.sql("DESCRIBE TABLE EXTENDED cli_test.fact_rental").collect()
    assert any(r[0] == "Num Buckets" and r[1] == "4" for r in detail)


def test_command_line_options_for_databases():
    args = build_parser().parse_args(["load", "--jdbc", "--warehouse", "w", "--database-names", "--table", "rental=hire",
                                      "--partition", "rental=rental_id,1,900,8"])
    assert args.database_names and args.table == [("rental", "hire")]
    assert args.partition == [("rental", ("rental_id", 1, 900, 8))]
