"""Drop boilerplate lines by how many of a site's pages carry them.

Only DataFrame functions are used: texts stay in the JVM throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line is boilerplate if it stands on more than this share of its site's pages, and on
#: at least so many of them: on a site with few pages a share says nothing.
MAX_SHARE = 0.1
MIN_PAGES = 5
#: On a smaller site it must stand on every page, of at least so many different ones.
MIN_DIFFERENT = 3


def line_keys(text: Column) -> Column:
    """Hash of each line of a text as readers see it, whatever its letter case and white space; zero
    for blank lines. The whole text is tidied at once, as a pattern per line takes far longer."""
    tidy = F.regexp_replace(F.lower(text), r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]", " ")
    return F.transform(F.split(tidy, "\n"), lambda line: F.when(F.trim(line) == "", F.lit(0)).otherwise(
        F.xxhash64(F.trim(line))))


def boilerplate_lines(pages: DataFrame, site: Column, text: Column, max_share: float = MAX_SHARE,
                      min_pages: int = MIN_PAGES, spare_copies: bool = False,
                      line_hashes: Column | None = None) -> DataFrame:
    """Per site, the hashes of its boilerplate lines: ``(site, boilerplate array<long>)``.

    A page counts once for each line it holds. As shares over a site add up to its mean
    number of different lines per page, a site has at most ``mean / max_share`` such lines.
    With ``spare_copies``, pages of a site with equal texts count as one. ``line_hashes`` are the
    stored ``line_keys`` of the texts, if there are any; the texts are then not read.
    """
    every = line_keys(text) if line_hashes is None else line_hashes
    keys = F.array_distinct(every)
    held = pages.select(site.alias("site"), keys.alias("keys"))
    copy = F.xxhash64(text if line_hashes is None else line_hashes)
    different = F.count_distinct(copy)
    if spare_copies:
        # Hashes stand for the texts, which are not moved.
        held = (pages.select(site.alias("site"), copy.alias("copy"), keys.alias("keys"))
                .groupBy("site", "copy").agg(F.first("keys").alias("keys")))
    counts = (held.select("site", F.explode("keys").alias("line")).where("line != 0")
              .groupBy("site", "line").agg(F.count("*").alias("n")))
    totals = pages.groupBy(site.alias("of")).agg(
        (different if spare_copies else F.count("*")).alias("total"), different.alias("different"))
    on_all = (F.col("n") == F.col("total")) & (F.col("different") >= MIN_DIFFERENT)
    return (counts.where(F.col("n") >= min(min_pages, MIN_DIFFERENT))
            .join(totals, F.col("site").eqNullSafe(F.col("of")))
            .where((F.col("n") > max_share * F.col("total")) & ((F.col("n") >= min_pages) | on_all))
            .groupBy("site").agg(F.collect_list("line").alias("boilerplate")))


def without_boilerplate(pages: DataFrame, site: Column, text_column: str = "text",
                        max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES,
                        spare_copies: bool = False, hashes_column: str | None = None) -> DataFrame:
    """The pages with boilerplate lines cut out of their text.

    A line is boilerplate if it stands on more than ``max_share`` of its site's pages and on
    ``min_pages`` of them at least; on a site with fewer pages, if it stands on all of them and at
    least three differ.

    Lines are compared without letter case and runs of white space; blank lines stay. All
    pages and all their columns stay, in their order; a text without boilerplate is unchanged,
    null included. A page whose site is null belongs to one nameless site. Repeated pages count
    each time. An empty table gives an empty table.

    With ``spare_copies``, equal texts of a site count once, and a text that would lose all it
    says stays as it was. A text that was copied often is then left for a later step to thin out.

    ``hashes_column`` names a column with the texts' ``line_keys``, which saves working them out
    twice. It isn't returned.
    """
    stored = None if hashes_column is None else F.col(hashes_column)
    common = boilerplate_lines(pages, site, F.col(text_column), max_share, min_pages, spare_copies, stored)
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"),
                        site.alias("own"))
    text = F.col("page").getField(text_column)
    hashes = line_keys(text) if hashes_column is None else F.col("page").getField(hashes_column)
    # A line that goes becomes null, which joining the lines skips.
    kept = F.array_join(F.zip_with(F.split(text, "\n"), hashes, lambda line, key: F.when(
        ~F.array_contains("boilerplate", key), line)), "\n")
    joined = rows.join(common, F.col("own").eqNullSafe(F.col("site")), "left")
    cut = joined.select("page", F.when(F.col("boilerplate").isNull(), text).otherwise(kept).alias("cut"))
    left = F.when(F.col("cut").rlike(r"\S"), F.col("cut")).otherwise(text) if spare_copies else F.col("cut")
    return cut.select(*[(left if c == text_column else F.col("page").getField(c)).alias(c)
                        for c in pages.columns if c != hashes_column])


def host(url: Column) -> Column:
    """Host of a web address in lower case, without user, port and a leading ``www.`` or ``m.``."""
    name = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.regexp_replace(name, r"^(www|m)\.", "")


def visible_lines(html: Column) -> Column:
    """Text of a web page, one line for each block element."""
    bare = F.regexp_replace(html, r"(?is)<(?:!--.*?-->|(script|style|head)\b.*?</\1\s*>)", "\n")
    # Names of block elements, by their first letters.
    blocks = F.regexp_replace(
        bare, r"(?i)</?+(?:a(?:ddress|rticle|side)|b(?:lockquote|r)|d(?:d|iv|l|t)|f(?:igure|ooter|orm)|h(?:[1-6r]|eader)"
              r"|li|main|nav|ol|p(?:re)?|section|t(?:able|[dhr])|ul)\b[^>]*+>", "\n")
    plain = F.regexp_replace(blocks, r"<[^>]*+>", "")
    for name, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'),
                       ("&#39;", "'"), ("&amp;", "&")):
        plain = F.replace(plain, F.lit(name), F.lit(char))
    return F.btrim(F.regexp_replace(plain, r"[ \t\r]*+\n\s*+", "\n"), F.lit(" \n"))
