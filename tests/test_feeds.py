"""Feed documents, fetching and the source list, on small made-up inputs."""

import datetime as dt


from feedmart.schemas import SOURCE_CONFIG
from feedmart.sources import config as cfg

T = dt.datetime(2024, 3, 25, 10, 0)

# Made-up feed documents covering RSS, Atom, CDATA, entities, repeated and empty
# categories, missing fields, truncation, a non-feed page and failed fetches.
RSS = ('<?xml version="1.0"?><rss version="2.0"><channel><title>x</title>'
       '<item><title> A &amp; B </title><link>l0</link><description><![CDATA[<p>x</p>]]></description>'
       '<category>c1</category><category>c2</category><pubDate>Mon, 25 Mar 2024 10:00:00 +0000</pubDate></item>'
       '<item><title></title><category/></item>'
       '<item><description>&lt;b&gt;hi&lt;/b&gt;</description></item></channel></rss>')
ATOM = ('<feed xmlns="http://www.w3.org/2005/Atom"><entry><title>E</title><link href="self" rel="self"/>'
        '<link href="alt" rel="alternate"/><summary>S</summary><category term="t1"/>'
        '<published>2024-03-25T06:46:00Z</published></entry><entry><title>F</title><link href="only"/></entry></feed>')
BODIES = [(1, "u-rss", T, RSS, None), (1, "u-rss", T, RSS, None), (1, "u-atom", T, ATOM, None),
          (1, "u-empty", T, '<rss><channel><title>t</title></channel></rss>', None),
          (1, "u-trunc", T, RSS[:150], None), (1, "u-html", T, "<html><body>Back soon</body></html>", None),
          (1, "u-fail", T, None, "HTTP 503"), (1, "u-junk", T, "not xml", None)]


def test_fetch_feeds_lands_every_url_of_the_list_in_force(spark, tmp_path):
    """Made-up list and answers: one URL in five does not answer."""
    from feedmart.plans.feeds import fetch_feeds
    from feedmart.sources.fetching import FeedSource

    class Answers(FeedSource):
        @staticmethod
        def get(url, timeout):
            if url.endswith("0") or url.endswith("5"):
                raise TimeoutError(f"no answer in {timeout} s")
            return f"<rss>{url}</rss>"
    urls = [f"https://made-up.example/{k}" for k in range(50)]
    lists = [(1, dt.datetime(2024, 1, 1), "https://old.example/1"), (2, dt.datetime(2024, 1, 2), "\n ".join([*urls, urls[1]])),
             (3, dt.datetime(2024, 1, 3), " ")]
    spark.createDataFrame(lists, SOURCE_CONFIG).write.parquet(str(tmp_path / "source_config.parquet"))
    got = fetch_feeds(spark, str(tmp_path), "2024-01-02 12:00:00", str(tmp_path / "out"), Answers).collect()
    assert sorted(r.source_url for r in got) == sorted(urls) and len({r.poll_id for r in got}) == 1
    for r in got:
        fails = r.source_url[-1] in "05"
        assert (r.body, r.error) == ((None, "TimeoutError: no answer in 30.0 s") if fails else (f"<rss>{r.source_url}</rss>", None))
    assert fetch_feeds(spark, str(tmp_path), source=Answers).isEmpty()


# Made-up documents, with what a strict reader makes of each.
FORMS = [("\ufeff" + RSS, "rss"), ("\ufeff\n" + RSS[21:], "rss"), ('<!DOCTYPE rss [<!ENTITY x "a>b">]>' + RSS[21:], "rss"),
         (RSS + "text", "malformed"), (RSS + RSS[21:], "malformed"), (RSS + "<b/>", "malformed"), (RSS + "<!-- </rss> --> <?p?>\n", "rss"),
         (RSS.replace("<p>x</p>", "</rss> x"), "rss"), ("<страница><а>x</а></страница>", "not_feed"), ("<страница><а>x</страница>", "malformed"),
         ("<rss/>", "rss"), ("<a(b></a(b>", "malformed"), ("< rss></rss>", "malformed"), ("", "malformed"), (RSS.replace("&amp;", "&nbsp;"), "malformed")]


def test_source_list(spark):
    texts = [(1, dt.datetime(2024, 1, 1), " https://www.a.example/rss\t\r\nhttp://b.example/x  https://www.a.example/rss "),
             (2, dt.datetime(2024, 1, 2), "https://WWW.C.example https://www.a.example/rss"),
             (3, dt.datetime(2024, 1, 3), "  \n ")]
    config = spark.createDataFrame(texts, SOURCE_CONFIG)
    parsed = [(r.config_id, r.pos, r.source_url, r.source_name)
              for r in cfg.parse_source_list(config).orderBy("config_id", "pos").collect()]
    assert parsed == [(1, 0, "https://www.a.example/rss", "a"), (1, 1, "http://b.example/x", "http://b"),
                      (1, 2, "https://www.a.example/rss", "a"), (2, 0, "https://WWW.C.example", "WWW"),
                      (2, 1, "https://www.a.example/rss", "a")]
    changes = {(r.config_id, r.source_url, r.change) for r in cfg.source_list_changes(config).collect()}
    assert changes == {(2, "https://WWW.C.example", "added"), (2, "http://b.example/x", "removed"),
                       (3, "https://WWW.C.example", "removed"), (3, "https://www.a.example/rss", "removed")}
    in_force = {r.source_url: r.pos for r in cfg.list_in_force(config, "2024-01-01 12:00:00").collect()}
    assert in_force == {"https://www.a.example/rss": 0, "http://b.example/x": 1}
