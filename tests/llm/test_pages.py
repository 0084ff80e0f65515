"""Addresses, rules, the address model and shared lines on small made-up pages."""

from cohortlens.llm.boilerplate import drop_boilerplate
from cohortlens.llm.url_filter import judge_urls, train_urls

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
         ("block", "com/de/")]


def examples(spark):
    """A few labelled sites, made up for the test, each with several paths."""
    unwanted = "casino-royal jackpot-casino poker-win online-poker sports-bets free-bets".split()
    wanted = "city-news daily-news library university-library weather museum".split()
    return spark.createDataFrame([(f"https://{site}.test{path}", label) for label, sites in ((1, unwanted), (0, wanted))
                                  for site in sites for path in ("", "/", "/en/12", "/about")], "url string, label int")


def test_rules_and_model(spark):
    cases = {                                                       # addresses made up for the test
        "https://A.Example.ORG/en/17?x=/es/": ("a.example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/es": ("example.org", "/es", "org/", "allow"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://casino-win.com/fr/1#a": ("casino-win.com", "/fr/1", "com/fr/", "allow"),
        "http://news.com/DE/": ("news.com", "/DE/", None, "allow"),
        "http://org": ("org", "", None, "allow"),
        "x://y://z/1": ("y:", "//z/1", None, "allow"),
        "https://m.casino-jackpot.net/en/5": ("m.casino-jackpot.net", "/en/5", None, "block"),
        "http://free-poker-bets.net/": ("free-poker-bets.net", "/", None, "block"),
        "http://city-library.net/en/88?casino": ("city-library.net", "/en/88", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "line\nbreak://h\n/p\n?": ("h\n", "/p\n", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "r") for i, url in enumerate(cases)], "page_id long, url string, rule string")
    got = judge_urls(pages, train_urls(examples(spark)), RULES).orderBy("page_id").collect()
    assert {url: (r["host"], r["path"], r["rule"], r["verdict"]) for url, r in zip(cases, got)} == cases
    assert all(0 <= r["score"] <= 1 for r in got)
    assert judge_urls(pages.where("false"), train_urls(examples(spark).where("false")), RULES).count() == 0


def test_lines_most_pages_share_go(spark):
    page = lambda i: f"<html><body><nav>Home</nav><p>Text <b>{i}</b>.</p><p>twice</p><p>twice</p>" \
                     f"{'<div>rare</div>' if i < 2 else ''}<script>var p='<p>x</p>'</script>Foot<br>end</body>"
    rows = [(i, "http://big.test/" + str(i), page(i)) for i in range(4)]
    rows += [(10, "http://small.test/", page(0)), (11, "http://small.test/b", page(0)), (12, None, None), (13, "x", "")]
    got = {r["page_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in drop_boilerplate(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == ("Text 3.", 6, 5)
    assert got[0] == ("Text 0.\nrare", 7, 5)
    assert got[10] == ("Home\nText 0.\ntwice\ntwice\nrare\nFoot\nend", 7, 0)
    assert got[12] == got[13] == ("", 0, 0)
