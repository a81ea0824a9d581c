"""Revisits against a plain search through earlier responses. The crawl is made up."""

import datetime as dt
import random

from clickscope.llm.revisits import resolve_revisits

SCHEMA = "record_id long, record_type string, url string, fetched_at timestamp, headers map<string,string>, body string"
T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_latest_earlier_response_with_equal_validators(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        kind = rng.choice(["response", "revisit"])
        url = rng.choice(["http://A.com/x", "https://www.a.com/x#top", "a.com:80/x/", "http://b.org/?q=1", None])
        at = None if rng.random() < 0.05 else T0 + dt.timedelta(hours=rng.randint(0, 80))
        headers = rng.choice([None, {"ETag": '"1"', "Age": "5"}, {"etag": 'W/"1"', "Content-Type": "no"}, {"etag": '"2"'}])
        rows.append((i, kind, url, at, headers, f"body {i}" if kind == "response" else None))
    key = lambda u: u and next(site for site in "cba" if site == "a" or f"{site}.org" in u)
    tag = lambda h: next((v.removeprefix("W/") for k, v in (h or {}).items() if k.lower() == "etag"), None)
    rows.append((500, "response", "http://c.org/", T0, {"ETag": '"9"'}, "long " * 200_000))
    rows.append((501, "revisit", "http://c.org/", T0 + dt.timedelta(hours=1), {"ETag": '"9"'}, None))
    # every record comes twice, with columns that clash with names used inside
    records = spark.createDataFrame([(*r, 1, "x") for r in rows + rows], SCHEMA + ", found long, response_id string")
    found = resolve_revisits(records).collect()
    got = {r["record_id"]: r for r in found}
    assert len(got) == len(found)
    assert set(got) == {r[0] for r in rows if r[1] == "revisit"}
    outcomes = set()
    for i, kind, url, at, headers, _ in rows:
        if kind != "revisit":
            continue
        earlier = [r for r in rows if r[1] == "response" and url and r[2] and key(r[2]) == key(url) and at and r[3] and r[3] < at]
        last = max(earlier, key=lambda r: (r[3], r[0]), default=None)
        r = got[i]
        outcomes.add(r["outcome"])
        if last is None:
            assert (r["outcome"], r["body"]) == ("no_response", None)
        elif tag(headers) and tag(last[4]) and tag(headers) != tag(last[4]):
            assert (r["outcome"], r["body"]) == ("validators_differ", None)
        else:
            assert (r["outcome"], r["response_id"], r["body"]) == ("resolved", last[0], last[5])
            stored = {k.lower(): v for k, v in (last[4] or {}).items()}
            assert r["headers"] == stored | {k.lower(): v for k, v in (headers or {}).items() if k.lower() != "content-type"}
    assert len(outcomes) == 3
    nameless = spark.createDataFrame([(None, "revisit", "http://a.com", T0, None, None)] * 2, SCHEMA)
    assert [r["outcome"] for r in resolve_revisits(nameless).collect()] == ["no_response"] * 2
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
