"""Remove boilerplate lines repeated across a site's pages, such as menus and footers, in pure Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltbed.functions.expressions import quote_identifier
from siltbed.llm.frames import document_key, pack_row, unpack_row
from siltbed.operators.skew import join_totals
from siltbed.runtime import stored

# Maximum line hashes to broadcast, in total and per site. The per-site limit bounds the cost of checking a page.
BROADCAST_LINES, LINES_PER_SITE = 2_000_000, 4096

_REMAINING_LINES_SQL = r"array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i]), '\n')"


def drop_boilerplate_lines(
    docs: DataFrame,
    host_col: str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
    counts: bool = True,
) -> DataFrame:
    """Return every row of `docs` with its site's boilerplate lines removed from `text`.

    A line is boilerplate if the fraction of the host's pages containing it exceeds `max_ratio` and it appears on at
    least `min_pages` pages, which protects the content of small sites. Lines are split on line feeds and compared by
    64-bit hash after trimming spaces, tabs and carriage returns. All occurrences are removed, and the remaining lines
    keep their order and content. If `counts` is set, `n_lines` and `n_dropped` are added, replacing any existing
    columns with those names. All other columns are unchanged.

    Blank lines are always kept. Null text stays null and has zero lines, and a page containing only boilerplate
    becomes empty. Rows with a null host form one site. Every row counts as a page, including duplicates and rows
    with a null id or text.

    Counts are computed on hashes. Boilerplate for large sites is broadcast, so their text is not shuffled. Pages of
    the remaining sites are shuffled once, by document, never by host or line.
    """
    site_key = F.xxhash64(F.col(quote_identifier(host_col)))
    page_key = document_key(site_key)
    line_hashes = F.transform(F.split("text", "\n"), _line_hash)
    pages = stored(
        docs.select(
            page_key.alias("page"), site_key.alias("site"), line_hashes.alias("lines")
        )
    )
    sites = stored(pages.groupBy("site").agg(F.count("*").alias("site_pages")))
    boilerplate = _find_boilerplate(pages, sites, max_ratio, min_pages)
    broadcast_lookup = _select_broadcast_boilerplate(boilerplate, sites)

    def exclude_broadcast_sites(df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(broadcast_lookup.select("site")), "site", "left_anti"
        )

    rows = pack_row(docs, page=page_key, site=site_key)
    lines = F.split("row.text", "\n")
    drop_positions = F.transform(
        "lines", lambda line, i: F.when(F.array_contains("listed", _line_hash(line)), i)
    )
    all_broadcast = exclude_broadcast_sites(boilerplate).isEmpty()
    marked = rows.join(
        F.broadcast(broadcast_lookup), "site", "left" if all_broadcast else "inner"
    )
    marked = marked.withColumn("lines", lines).select(
        "row", "lines", F.array_compact(drop_positions).alias("dropped")
    )
    if not all_broadcast:
        removals = _find_lines_to_drop(exclude_broadcast_sites(pages), boilerplate)
        marked = marked.union(
            exclude_broadcast_sites(rows)
            .join(removals, "page", "left")
            .select("row", lines, "dropped")
        )

    columns = {"text": f"if(array_size(dropped) > 0, {_REMAINING_LINES_SQL}, row.text)"}
    if counts:
        columns |= {
            "n_lines": "coalesce(array_size(lines), 0L)",
            "n_dropped": "coalesce(array_size(dropped), 0L)",
        }
    return unpack_row(
        marked, **{name: F.expr(value) for name, value in columns.items()}
    )


def _line_hash(line: Column) -> Column:
    content = F.btrim(line, F.lit(" \t\r"))
    return F.when(content != "", F.xxhash64(content))


def _find_boilerplate(
    pages: DataFrame, sites: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the `site`, `line` hash and page count (`line_pages`) of every boilerplate line."""
    repeated_lines = stored(
        pages.select(
            "site", F.explode(F.array_distinct(F.array_compact("lines"))).alias("line")
        )
        .groupBy("site", "line")
        .agg(F.count("*").alias("line_pages"))
        .filter(F.col("line_pages") >= min_pages)
    )
    with_site_totals = join_totals(repeated_lines, sites, ["site"], "site_pages")
    return stored(
        with_site_totals.filter(
            F.col("line_pages") / F.col("site_pages") > max_ratio
        ).drop("site_pages")
    )


def _select_broadcast_boilerplate(
    boilerplate: DataFrame, sites: DataFrame
) -> DataFrame:
    """Collect boilerplate hashes into a `listed` array for each site that fits its broadcast budget.

    A site's budget is proportional to its share of all pages, capped at `LINES_PER_SITE`.
    """
    budget_per_page = BROADCAST_LINES / (sites.agg(F.sum("site_pages")).first()[0] or 1)
    budget = F.least(F.col("site_pages") * budget_per_page - 1, F.lit(LINES_PER_SITE))
    eligible_sites = sites.join(
        boilerplate.groupBy("site").count(), "site", "left"
    ).filter(F.zeroifnull("count") <= budget)
    return stored(
        eligible_sites.join(boilerplate, "site", "left")
        .groupBy("site")
        .agg(F.collect_list("line").alias("listed"))
    )


def _find_lines_to_drop(pages: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Return the positions of the lines to remove (`dropped`) for each `page` that contains boilerplate."""
    line_positions = pages.select(
        "page", "site", F.posexplode("lines").alias("place", "line")
    )
    matches = join_totals(line_positions, boilerplate, ["site", "line"], "line_pages")
    return stored(matches.groupBy("page").agg(F.collect_set("place").alias("dropped")))
