"""Per-site line deduplication: a line that appears on too many of a site's pages is boilerplate.

Frequency is relative to the site, so a small site's footer is detected, while a line quoted by a
few pages of a huge site is kept. Lines are counted by hash with map-side aggregation, so neither a
dominant site nor its footer causes task skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.batches import unused_name
from paytally.operators.joins import skew_join
from paytally.sources.scratch import materialize

MAX_RATIO = 0.01
MIN_PAGES = 3


def url_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies_once: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_column: str = "n_removed",
) -> DataFrame:
    """Remove lines found on over ``max_ratio`` of a site's pages and on at least ``min_pages``.

    Replaces the text with its remaining lines, in order, and adds the number of lines removed.
    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. A
    line is counted once per page, but all of its occurrences are removed. Blank lines are kept.

    Every row counts as a page regardless of its id, even if its text is null or empty; such a text
    has no lines and is left unchanged. Rows with a null site are treated as one site. With
    ``count_copies_once``, pages of a site with identical lines are counted once, so that a heavily
    duplicated page keeps its text.
    """
    text = F.col(text_column).cast("string")
    lines = F.when(text != "", F.split(text, "\n")).otherwise(
        F.array().cast("array<string>")
    )
    site = F.col(site) if isinstance(site, str) else site
    # Rows with the same key lose the same lines. The id is only a salt to spread out duplicates.
    page_key = F.struct(
        F.xxhash64(id_column, site).alias("place"), F.xxhash64(text).alias("content")
    )
    pages = materialize(
        docs.select(
            page_key.alias("page"),
            F.xxhash64(site).alias("site"),
            F.transform(lines, _line_hash).alias("lines"),
        )
    )
    pages_to_count = pages.select("site", "lines")
    common_lines = _find_common_lines(
        pages_to_count.distinct() if count_copies_once else pages_to_count,
        max_ratio,
        min_pages,
    )

    key_column = unused_name(docs, "page")
    removed_column = unused_name(docs, "removed")
    exploded_lines = pages.select(
        "page", "site", F.posexplode("lines").alias("position", "line")
    )
    exploded_lines = exploded_lines.filter(F.isnotnull("line"))
    removals = (
        skew_join(exploded_lines, common_lines, ["site", "line"], "left_semi")
        .groupBy(F.col("page").alias(key_column))
        .agg(F.sort_array(F.collect_set("position")).alias(removed_column))
    )
    joined = skew_join(
        docs.withColumn(key_column, page_key),
        materialize(removals),
        [key_column],
        "left",
    )
    return joined.withColumns(
        {
            text_column: F.when(F.isnull(removed_column), text).otherwise(
                _drop_lines(lines, F.col(removed_column))
            ),
            count_column: F.coalesce(F.array_size(removed_column), F.lit(0)).cast(
                "long"
            ),
        }
    ).drop(key_column, removed_column)


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_common_lines(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    site_totals = pages.groupBy("site").agg(F.count("*").alias("total"))
    line_counts = (
        pages.select("site", F.explode(F.array_distinct("lines")).alias("line"))
        .filter(F.isnotnull("line"))
        .groupBy("site", "line")
        .count()
        .filter(F.col("count") >= min_pages)
    )
    counts_with_totals = skew_join(line_counts, site_totals, ["site"])
    common_lines = counts_with_totals.filter(
        F.col("count") / F.col("total") > max_ratio
    )
    return materialize(common_lines.select("site", "line"))


def _drop_lines(lines: Column, positions: Column) -> Column:
    """Drop the lines at the sorted ``positions`` and join the rest, in time linear in page size."""

    def get_remaining_lines(all_lines: Column) -> Column:
        lower_bounds = F.array_prepend(positions, -1)
        upper_bounds = F.array_append(positions, F.size(all_lines))
        segments = F.zip_with(
            lower_bounds,
            upper_bounds,
            lambda lo, hi: F.slice(all_lines, lo + 2, hi - lo - 1),
        )
        return F.flatten(segments)

    # Bind the lines to a lambda variable so that the text is split only once.
    return F.array_join(F.transform(F.array(lines), get_remaining_lines)[0], "\n")
