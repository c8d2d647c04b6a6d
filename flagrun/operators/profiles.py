"""Player profile links and ratings, read from landed search and profile pages.

Pages are fetched by an outside crawler and land in a ``(url, fetched_at,
status, body)`` table; these jobs only read it.  Markup is matched with
regular expressions inside Spark, and only HTML character references are
decoded by a small vectorised helper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagrun.functions.text import (class_pattern, percent_encode, strip_tags, strip_ws,
                                    unescape_html)
from flagrun.operators.ranking import positions

SITE = "https://stats.example.test"
SEARCH_PATH = "/playersearch?q="
PROFILE_PREFIX = "/profile/"
RATED_MODE = "Ranked CTF (NA)"


def distinct_players(roster: DataFrame) -> DataFrame:
    """Distinct non-null roster names, exact text."""
    return roster.select("player").where(F.col("player").isNotNull()).distinct()


def _known_links(profiles: DataFrame) -> DataFrame:
    return profiles.where(F.col("url") != "").select("player", "url")


def players_missing_profile(roster: DataFrame, profiles: DataFrame) -> DataFrame:
    """Roster names with no non-empty cached profile link (a cached '' is missing)."""
    return distinct_players(roster).join(_known_links(profiles), "player", "left_anti")


def players_with_profile(roster: DataFrame, profiles: DataFrame) -> DataFrame:
    """Roster names with a cached, non-empty profile link."""
    return distinct_players(roster).join(_known_links(profiles), "player")


def profile_search_urls(missing: DataFrame, site: str = SITE) -> DataFrame:
    """The search-page address to fetch for each name."""
    return missing.select("player", F.concat(F.lit(site + SEARCH_PATH),
                                             percent_encode(F.col("player"))).alias("url"))


def latest_pages(pages: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Per url, the body of its latest successful fetch.

    With ``wanted`` (rows with a ``url`` column) only those urls are kept, before
    the aggregate, so page bodies nobody asked for never reach the shuffle.
    """
    ok = pages.where(F.col("status") == 200)
    if wanted is not None:
        ok = ok.join(wanted.select("url"), "url", "left_semi")
    return ok.groupBy("url").agg(F.max(F.struct("fetched_at", "body")).body.alias("body"))


_ANCHOR = r'(?is)<a\b[^>]*?\bhref\s*=\s*"([^"]*)"[^>]*>(.*?)</a>'


def extract_profile_links(search: DataFrame, pages: DataFrame, site: str = SITE) -> DataFrame:
    """Per searched name, the first profile link whose text matches the name.

    The text of an anchor is matched after removing inner tags, decoding
    character references and stripping white space, ignoring case.  A landed
    page with no match gives ''; a name whose page never landed gives no row.
    """
    landed = search.join(latest_pages(pages, search), "url")
    anchors = F.arrays_zip(F.regexp_extract_all("body", F.lit(_ANCHOR), 1).alias("href"),
                           F.regexp_extract_all("body", F.lit(_ANCHOR), 2).alias("text"))
    # Profile anchors only, still in document order; a page without any keeps
    # one row with a null anchor, so its player still gets ''.
    candidates = F.filter(anchors, lambda a: a["href"].startswith(PROFILE_PREFIX))
    rows = landed.select("player", F.posexplode_outer(candidates).alias("pos", "a"))
    shown = strip_ws(unescape_html(strip_tags(F.col("a.text"))))
    hit = F.lower(shown) == F.lower(strip_ws(F.col("player")))
    first = F.min(F.when(hit, F.struct("pos", F.col("a.href").alias("href")))).href
    return (rows.groupBy("player").agg(first.alias("href"))
            .select("player", F.when(F.col("href").isNull(), F.lit(""))
                    .otherwise(F.concat(F.lit(site), F.col("href"))).alias("url")))


_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
_CELL = r"(?is)<td\b[^>]*>(.*?)</td>"


def _span_text(container, css_class: str):
    inner = F.regexp_extract(container, class_pattern("span", css_class) + r"(.*?)</span>", 1)
    return strip_ws(unescape_html(strip_tags(inner)))


def _up_to_closing_div(inside):
    """What a div holds, given the text after its opening tag; divs within it are kept."""
    tags, texts = (F.regexp_extract_all(inside, F.lit(r"(?is)(<div\b|</div\b|\A)(.*?)(?=<div\b|</div\b|\z)"), F.lit(g))
                   for g in (1, 2))
    step = lambda part: F.when(F.lower(part["tag"]) == "<div", 1).when(part["tag"] != "", -1).otherwise(0)

    def add(done, part):
        depth = F.when(done["depth"] > 0, done["depth"] + step(part)).otherwise(0)
        return F.struct(depth.alias("depth"), F.when(depth > 0, F.concat(done["text"], part["tag"], part["text"]))
                        .otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(1).alias("depth"), F.lit("").alias("text"))
    return F.aggregate(F.arrays_zip(tags.alias("tag"), texts.alias("text")), start, add)["text"]


def _with_ratings(landed: DataFrame) -> DataFrame:
    """Profile pages with tier, skill and rank from the page's rated-mode row.

    The first table row with at least two cells whose first cell's text has the
    rated mode is used; later rows are never tried.  Inside its second cell's
    ``profile-tier-display`` block the three spans are read; anything missing
    gives ''.
    """
    rows = F.regexp_extract_all(F.col("body"), F.lit(_ROW), 1)
    cells = F.filter(F.transform(rows, lambda r: F.regexp_extract_all(r, F.lit(_CELL), 1)), lambda c: F.size(c) >= 2)
    # Character references are decoded in all first cells at once.
    names = F.split(unescape_html(F.array_join(F.transform(cells, lambda c: strip_tags(c[0])), "\x00")), "\x00")
    rated = F.nullif(F.array_position(F.transform(names, lambda n: n.contains(RATED_MODE)), True), F.lit(0))
    second = F.try_element_at(F.try_element_at(cells, rated.cast("int")), F.lit(2))
    opening = class_pattern("div", "profile-tier-display")
    has_block = F.coalesce(second.rlike(opening), F.lit(False))
    block = F.when(has_block, _up_to_closing_div(F.regexp_extract(second, opening + r"(.*)\z", 1)))
    out = landed.withColumn("block", block)
    fields = {c: F.coalesce(_span_text(F.col("block"), cls), F.lit(""))
              for c, cls in (("tier", "tier-badge"), ("skill", "skill-value"),
                             ("rank", "rank-value"))}
    return out.withColumns(fields).drop("block")


def extract_profile_ratings(linked: DataFrame, pages: DataFrame) -> DataFrame:
    """Per name with a link whose page landed: the tier, skill and rank it shows."""
    landed = linked.join(latest_pages(pages, linked), "url")
    return _with_ratings(landed).select("player", "tier", "skill", "rank")


def profile_ladder(pages: DataFrame) -> DataFrame:
    """Every landed profile with a numeric skill, ranked by it; equal skills share a position.

    Each page counts with its latest successful fetch.  The player's name is the
    page's first heading, '' without one.  Positions come from a distributed sort.
    """
    landed = latest_pages(pages.where(F.col("url").contains(PROFILE_PREFIX)))
    heading = F.regexp_extract("body", r"(?is)<h1\b[^>]*>(.*?)</h1>", 1)
    rated = (_with_ratings(landed.withColumn("player", strip_ws(unescape_html(strip_tags(heading)))))
             .where(F.col("skill").rlike(r"\A[0-9]+(\.[0-9]+)?\z"))
             .withColumn("skill", F.col("skill").cast("double")))
    ordered = positions(rated.select("url", "skill"), [], [F.desc("skill"), F.col("url")])
    first = ordered.groupBy("skill").agg(F.min("position").alias("position"))
    return rated.join(first, "skill").select("url", "position", "player", "tier", "skill", "rank")


def upsert_profiles(old: DataFrame, found: DataFrame) -> DataFrame:
    """Stored links after a refresh: existing non-empty links kept, misses not stored."""
    new = found.where(F.col("url") != "").select("player", F.col("url").alias("_new"))
    merged = old.select("player", F.col("url").alias("_old")).join(new, "player", "full_outer")
    url = F.coalesce(F.nullif(F.col("_old"), F.lit("")), F.col("_new"), F.lit(""))
    return merged.select("player", url.alias("url"))


def upsert_ratings(old: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Stored ratings after a refresh: refreshed names overwritten, the rest kept."""
    cols = ["player", "tier", "skill", "rank"]
    return (old.select(*cols).join(refreshed.select("player"), "player", "left_anti")
            .unionByName(refreshed.select(*cols)))
