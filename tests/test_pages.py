"""Profile links, ratings, sitemaps and cache upserts from landed pages.

Every page, name and address below is made up for the test.
"""

import datetime as dt

from flagrun.operators import profiles
from flagrun.sources.tables import SCHEMAS

SITE = "https://stats.example.test"
T = dt.datetime(2025, 5, 1)


def pages(spark, rows):
    return spark.createDataFrame([(u, T + dt.timedelta(seconds=i), s, b)
                                  for i, (u, s, b) in enumerate(rows)], SCHEMAS["web_landing"])


def search_page(*anchors):
    links = "".join(f'<p><a class="player" href="{h}">{t}</a></p>' for h, t in anchors)
    return f'<html><body><div class="results">{links}</div><a href="/about">About</a></body></html>'


def test_first_matching_profile_link(spark):
    search = spark.createDataFrame([("bob", f"{SITE}/playersearch?q=bob"),
                                    ("a&b", f"{SITE}/playersearch?q=a%26b"),
                                    ("<i>x</i>", f"{SITE}/playersearch?q=%3Ci%3Ex%3C/i%3E"),
                                    ("nobody", f"{SITE}/playersearch?q=nobody"),
                                    ("unlanded", f"{SITE}/playersearch?q=unlanded")],
                                   "player string, url string")
    landed = pages(spark, [
        (f"{SITE}/playersearch?q=bob", 200,
         search_page(("/profile/1", "Bobby"), ("/profile/2", " BOB "), ("/profile/3", "bob"))),
        (f"{SITE}/playersearch?q=a%26b", 200, search_page(("/profile/9", "  a&amp;b ")),),
        (f"{SITE}/playersearch?q=%3Ci%3Ex%3C/i%3E", 200,
         search_page(("/profile/7", "<i>x</i>y"), ("/profile/8", " &lt;i>x&lt;/i> "))),
        (f"{SITE}/playersearch?q=nobody", 200, search_page(("/profile/4", "somebody"))),
        (f"{SITE}/playersearch?q=unlanded", 500, ""),
    ])
    got = {r["player"]: r["url"] for r in profiles.extract_profile_links(search, landed).collect()}
    assert got == {"bob": f"{SITE}/profile/2", "a&b": f"{SITE}/profile/9",
                   "<i>x</i>": f"{SITE}/profile/8", "nobody": ""}


def profile_page(*rows):
    cells = "".join(f"<tr><td>{a}</td><td>{b}</td></tr>" for a, b in rows)
    return f'<html><body><table class="modes">{cells}</table></body></html>'


def block(tier=None, skill=None, rank=None):
    spans = "".join(f'<span class="{c}">{v}</span>' for c, v in
                    (("tier-badge", tier), ("skill-value", skill), ("rank-value", rank)) if v)
    return f'<div class="profile-tier-display">{spans}</div>'


def test_rating_row_rules(spark):
    linked = spark.createDataFrame([(p, f"{SITE}/profile/{p}") for p in ("a", "b", "c", "d")],
                                   "player string, url string")
    landed = pages(spark, [
        (f"{SITE}/profile/a", 200, profile_page(("Casual CTF", "12 games"),
                                                ("<b>Ranked CTF (NA)</b>", block("Gold", " 1800.5 ", "#12")))),
        (f"{SITE}/profile/b", 200, profile_page(("Ranked CTF (NA)", block("Silver", "1500.0")))),
        (f"{SITE}/profile/c", 200, profile_page(("Ranked CTF (NA)", "no block"),
                                                ("Ranked CTF (NA)", block("Gold", "1", "#1")))),
        (f"{SITE}/profile/d", 404, profile_page(("Ranked CTF (NA)", block("Gold", "1", "#1")))),
    ])
    got = {r["player"]: (r["tier"], r["skill"], r["rank"])
           for r in profiles.extract_profile_ratings(linked, landed).collect()}
    assert got == {"a": ("Gold", "1800.5", "#12"), "b": ("Silver", "1500.0", ""),
                   "c": ("", "", "")}


def test_upserts(spark):
    old = spark.createDataFrame([("a", "u1"), ("b", ""), ("c", "u3")], "player string, url string")
    found = spark.createDataFrame([("a", "new"), ("b", "u2"), ("d", ""), ("e", "u5")],
                                  "player string, url string")
    got = {r["player"]: r["url"] for r in profiles.upsert_profiles(old, found).collect()}
    assert got == {"a": "u1", "b": "u2", "c": "u3", "e": "u5"}
    cols = "player string, tier string, skill string, rank string"
    old_r = spark.createDataFrame([("a", "Gold", "1", "#1"), ("b", "Gold", "2", "#2")], cols)
    new_r = spark.createDataFrame([("b", "", "", ""), ("c", "Iron", "3", "#3")], cols)
    got = {r["player"]: r["tier"] for r in profiles.upsert_ratings(old_r, new_r).collect()}
    assert got == {"a": "Gold", "b": "", "c": "Iron"}


def sitemap(*locs, index=False):
    tag = "sitemap" if index else "url"
    items = "".join(f"<{tag}><loc>{loc}</loc></{tag}>" for loc in locs)
    return f'<?xml version="1.0"?><urlset>{items}</urlset>'


def test_ladder_ranks_latest_pages_and_shares_positions(spark):
    def profile(name, *values):
        return f"<h1>{name}</h1>" + profile_page(("Ranked CTF (NA)", block(*values)))

    landed = pages(spark, [
        (f"{SITE}/profile/a", 200, profile("Old", "Gold", "99", "1")),
        (f"{SITE}/profile/a", 200, profile(" A &amp; B ", "Gold", "30.5", "7")),
        (f"{SITE}/profile/a", 500, ""),
        (f"{SITE}/profile/b", 200, profile("b", None, "40", None)),
        (f"{SITE}/profile/c", 200, profile_page(("Ranked CTF (NA)", block("Gold", "40", "2")))),
        (f"{SITE}/profile/d", 200, profile("d", "Gold", "n/a", "3")),
        (f"{SITE}/playersearch?q=e", 200, profile("e", "Gold", "50", "3")),
    ])
    got = {r["url"][-1]: tuple(r)[1:] for r in profiles.profile_ladder(landed).collect()}
    assert got == {"a": (3, "A & B", "Gold", 30.5, "7"), "b": (1, "b", "", 40.0, ""),
                   "c": (1, "", "Gold", 40.0, "2")}
