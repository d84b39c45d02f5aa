import datetime as dt

from tests.llm.texts import clashing
from tweetlake.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id string, record_type string, url string, captured_at timestamp, status int, headers map<string,string>"


def at(minute):
    return dt.datetime(2020, 3, 1) + dt.timedelta(minutes=minute)


def test_canonical_urls(spark):
    urls = {"HTTP://www.Example.org:80/a?b=2&a=1#x": "example.org/a?a=1&b=2", "https://example.org": "example.org/",
            "http://u@example.org./A": "example.org/A", "no address": None, None: None}
    df = spark.createDataFrame([(u, c) for u, c in urls.items()], "url string, want string")
    assert all(r[0] == r[1] for r in df.select("want", canonical_url(df["url"])).collect())


def test_latest_earlier_response(spark):
    # Made-up captures of one much-visited page and a few odd records.
    page, rows, want = "http://example.org/p", [], {}
    for i in range(200):
        rows.append((f"r{i:03}", "response", page, at(10 * i), 200, {"ETag": f'"{i}"', "Content-Type": "text/html", "Age": "1"}))
        tag = i if i % 3 else "other"
        rows.append((f"v{i:03}", "revisit", page + "#top", at(10 * i + 5), 304, {"etag": f'W/"{tag}"', "content-type": "x", "Age": "2"}))
        want[f"v{i:03}"] = ("validated", f"r{i:03}") if i % 3 else ("changed", None)
    rows += [("same", "revisit", page, at(0), 304, None), ("late", "revisit", page, at(9999), 304, None),
             ("lost", "revisit", None, at(5), 304, {}), ("timeless", "revisit", page, None, 304, None),
             ("error", "response", page, at(9998), 500, {}), (None, "revisit", "http://other.org", at(1), 304, None)]
    want |= {"same": ("missing", None), "late": ("unverified", "r199"), "lost": ("missing", None),
             "timeless": ("missing", None), None: ("missing", None)}
    found = {r["record_id"]: r for r in resolve_revisits(clashing(spark, rows, SCHEMA)).collect()}
    assert {k: (r["outcome"], r["response_id"]) for k, r in found.items()} == want
    assert found["v001"]["headers"] == {"etag": 'W/"1"', "content-type": "text/html", "age": "2"}
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
