"""Page verdicts and preference formatting on small made-up tables."""

from chainlens.llm.chat_preferences import format_preferences
from chainlens.llm.url_filters import judge_pages

# Made-up pages: own rules, links between addresses, and odd urls.
PAGES = [
    (1, "http://A.example.net/de/1?x#y", None, "a.example.net", "/de/1", "net/", "block"),
    (2, "https://example.net/en/2", "", "example.net", "/en/2", "example.net/en/", "allow"),
    (3, "http://mirror.example/1", '<LINK href="http://a.example.net/de/1" rel="canonical">', "mirror.example", "/1", None, "block"),
    (4, "http://old.example/2", '<meta http-equiv=refresh content="0; url=/moved">', "old.example", "/2", None, "allow"),
    (5, "http://old.example/moved", '<link rel=canonical href="//bad.net/q">', "old.example", "/moved", None, "allow"),
    (6, "http://moved.example/a", None, "moved.example", "/a", None, "block"),
    (7, "http://notnet/fr/", None, "notnet", "/fr/", None, "allow"),
    (8, None, None, "", "", None, "allow"),
    (9, "no scheme", "<link rel=canonical href='x'>", "", "", None, "allow"),
    (9, "no scheme", None, "", "", None, "allow"),
    (10, "http://b.net", None, "b.net", "", None, "allow"),
    # A page without an address never passes on what its link leads to; relative targets start in the page's folder.
    (11, None, "<link rel=canonical href='http://blocked.net/x'>", "", "", None, "allow"),
    (12, "http://example.com/fr/a", "<link rel=canonical href='../de/./b?q'>", "example.com", "/fr/a", None, "block"),
    (13, "http://example.com", "<link rel=canonical href='de/c'>", "example.com", "", None, "block"),
    (14, "http://example.com/x/y", "<link rel=canonical href='?page=1'>", "example.com", "/x/y", None, "allow"),
]


def test_verdicts_follow_links_and_allow_wins(spark):
    pages = spark.createDataFrame([r[:3] for r in PAGES], "page_id long, url string, html string").selectExpr("*", "1 as host", "2 as rule")
    # A made-up redirect log: one alias is blocked; old.example/2 is tied to an allowed address too.
    moves = [("http://moved.example/a", "http://x.net/a"), ("http://old.example/2", "http://example.net/en/3"), (None, "http://x.net/")]
    redirects = spark.createDataFrame(moves, "source string, target string")
    got = judge_pages(pages, redirects=redirects).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((r[0], *r[3:]) for r in PAGES), key=str)
    assert judge_pages(pages.where("false")).collect() == []


def test_shared_turns_become_the_prompt(spark):
    # Made-up conversations; the last assistant turn differs in quality.
    ask = [("c", 0, "user", "hi"), ("c", 1, "assistant", "hello"), ("c", 2, "user", "why?")]
    schema = "conv_id string, turn int, role string, text string"
    good = spark.createDataFrame([*ask, ask[0], ("c", 3, "assistant", "because"), ("same", 0, "user", None), (None, None, None, "x")], schema)
    bad = spark.createDataFrame([*ask, ("c", 3, "assistant", "no"), ("same", 0, "user", None), ("only", 0, "assistant", "y")], schema)
    got = {r.conv_id: r for r in format_preferences(good.selectExpr("*", "1 as prompt"), bad).collect()}
    turn = "<|im_start|>{}\n{}<|im_end|>\n".format
    row = got["c"]
    assert row.prompt == turn("user", "hi") + turn("assistant", "hello") + turn("user", "why?")
    assert row.chosen == turn("assistant", "because") and row.rejected == turn("assistant", "no")
    assert [row.chosen[s.start : s.stop] for s in row.chosen_spans] == ["because<|im_end|>\n"]
    assert [row.rejected[s.start : s.stop] for s in row.rejected_spans] == ["no<|im_end|>\n"]
    assert (got["same"].prompt, got["same"].chosen, got["same"].rejected) == (turn("user", ""), "", "")
    assert (got["only"].prompt, got["only"].chosen, got["only"].rejected) == ("", "", turn("assistant", "y"))
    assert got[None].chosen == turn("", "x") and got[None].chosen_spans == []
    assert format_preferences(good.where("false"), bad.where("false")).collect() == []
