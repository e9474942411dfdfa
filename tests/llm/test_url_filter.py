from urllib.parse import urlsplit

from wattline.llm.url_filter import ADDRESS_FORMS, LABELLED_URLS, judge_urls

ROWS = [
    (1, None),
    (2, ""),
    (3, "no address"),
    (4, "http://www.example.NET/en/4?x=1"),
    (5, "http://www.example.net/de/4"),
    (6, "https://example.com/de/"),
    (7, "https://notexample.com/de/1"),
    (8, "https://a.org/fr/1#x"),
    (9, "http://other.net"),
    (10, "http://other.net?u=http://b.org/fr/"),
    (11, "https://www.casino-win.example.com/en/5"),
    (11, "https://www.casino-win.example.com/en/5"),
    (12, "https://blog.nation.example.org/en/7"),
    (None, "x://h/" + "long/" * 20_000),
]
RULED = {4: "example.net/en/", 5: "net/", 6: "example.com/de/", 8: "org/fr/"}


def test_parts_rules_and_learned_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "h", 1.0) for i, u in ROWS], "page_id long, url string, host string, features double")
    labelled = spark.createDataFrame(LABELLED_URLS, "url string, label int")
    got = judge_urls(pages, labelled).collect()
    assert len(got) == len(ROWS)
    for row in got:
        url = dict(ROWS)[row["page_id"]]
        parts = urlsplit(url) if url and "://" in url else urlsplit("")
        assert (row["host"], row["path"]) == (parts.netloc.lower(), parts.path)
        assert row["rule"] == RULED.get(row["page_id"])
    verdicts = {r["page_id"]: r["verdict"] for r in got}
    assert [i for i, v in sorted(verdicts.items(), key=str) if v == "block"] == [11, 5, 6]
    assert judge_urls(pages.limit(0), labelled).count() == 0


def test_held_out_addresses(spark):
    """Every fourth site is judged by a model that saw none of its addresses."""
    forms = len(ADDRESS_FORMS)
    unseen = lambda i: i // forms % 4 == 0
    train = spark.createDataFrame([r for i, r in enumerate(LABELLED_URLS) if not unseen(i)], "url string, label int")
    held = [(i, *r) for i, r in enumerate(LABELLED_URLS) if unseen(i)]
    pages = spark.createDataFrame(held, "page_id int, url string, label int")
    verdicts = {r["page_id"]: r["verdict"] for r in judge_urls(pages, train, rules=()).collect()}
    right = sum((verdicts[i] == "block") == bool(label) for i, _, label in held)
    assert right >= 0.75 * len(held)
