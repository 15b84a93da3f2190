import datetime as dt
import random

from starwright.llm.url_lists import judged_captures


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_captures_are_judged_by_entries_active_at_fetch_time(spark):
    entries = spark.createDataFrame([
        ("bad.example", "block", day(10)), ("bad.example", "off", day(20)), ("Bad.example", "block", day(30)),
        ("good.bad.example", "allow", day(0)), (None, "block", day(0)), ("odd.example", "block", None)],
        "host string, action string, listed_at timestamp")
    cases = [("http://bad.example/x", 9, None, "allow"), ("http://bad.example/x", 10, "bad.example", "block"),
             ("https://user@a.b.BAD.example.:80/x", 15, "bad.example", "block"), ("http://bad.example/x", 20, None, "allow"),
             ("http://bad.example", 99, "bad.example", "block"), ("http://good.bad.example/", 12, "good.bad.example", "allow"),
             ("http://notbad.example/", 12, None, "allow"), ("no url", 12, None, "allow"), (None, 12, None, "allow"),
             ("http://odd.example/", None, None, "allow")]
    captures = spark.createDataFrame([(i, u, None if d is None else day(d), "other") for i, (u, d, _, _) in enumerate(cases)],
                                     "page_id long, url string, fetched_at timestamp, host string")
    got = {r.page_id: (r.matched, r.action) for r in judged_captures(captures.union(captures), entries).collect()}
    assert got == {i: (m, a) for i, (_, _, m, a) in enumerate(cases)}
    assert judged_captures(captures, entries.where("false")).where("action != 'allow'").count() == 0


def test_same_verdicts_as_a_search_through_all_entries(spark):
    rng = random.Random(3)
    hosts = ["example", "a.example", "b.example", "x.a.example", "other.test"]
    # Hours of few days, so that moments repeat and many entries fall on days with captures.
    entries = list({(h, hour): (h, rng.choice(["block", "allow", "off", None]), day(hour / 24))
                    for h, hour in ((rng.choice(hosts), rng.randrange(0, 400, 3)) for _ in range(120))}.values())
    captures = [(i, f"https://{rng.choice(hosts)}/{i}", day(rng.randrange(-20, 900) / 24)) for i in range(600)]

    def expected(url, moment):
        labels = url.split("/")[2].split(".")
        for i in range(len(labels)):
            domain = ".".join(labels[i:])
            past = [(at, action) for host, action, at in entries if host == domain and at <= moment]
            action = max(past)[1] if past else None
            if action not in (None, "off"):
                return domain, action
        return None, "allow"

    rows = judged_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                           spark.createDataFrame(entries, "host string, action string, listed_at timestamp")).collect()
    assert {r.page_id: (r.matched, r.action) for r in rows} == {i: expected(url, at) for i, url, at in captures}
    assert len(rows) == len(captures)
