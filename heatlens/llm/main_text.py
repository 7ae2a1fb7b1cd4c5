"""Main text of web pages, told from boilerplate by a style tree per site.

Pages of one site are made from few templates.  Their element trees are laid
over each other: elements at the same place, with the same classes, become one
node.  A node matters in two ways.  Its presentation matters if pages fill it
with different kinds of children, and its content matters if they fill it with
different text; both are measured as entropy over the site's pages.  Menus,
notices and footers come out near 0, article paragraphs near 1.  Branches of
low importance are removed from each page.

A site with few pages gives little evidence, so elements that declare themselves
boilerplate, by tag, role or class name, are removed everywhere.  If a page
marks its article, only text inside it counts.

Pages are parsed where they lie; only hashes of nodes and text are shuffled.
A page that a site has many times counts once, and counts are summed before
and after the shuffle, so a site with a third of all pages is no burden.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatlens.llm.page_tree import Element, read_page, signed_hash
from heatlens.llm.storage import table
from heatlens.sources.stored import written

LEAST_IMPORTANCE = 0.15
#: Headings, paragraphs and items are never removed for themselves: "Ingredients" stands on every recipe.
TEXT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd pre blockquote figcaption caption td th".split())
#: Weight of a node's content against its presentation, to the power of the number of styles.
CONTENT_WEIGHT = 0.9
SEEN, TEXT, STYLE = 0, 1, 2


def page_host(url):
    """Lower-cased host of a URL column; empty without one."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def candidates(html: str | None) -> list[tuple[str, Element]]:
    """Blocks that may belong to the article, before the site's tree is asked."""
    blocks = [b for b in read_page(html or "") if not b[1].noise]
    return [b for b in blocks if b[1].article] or blocks


def page_features(html: str | None) -> tuple[int, list[tuple[int, int, int]]]:
    """Hash of a page's text, and its nodes with their texts and styles."""
    blocks = candidates(html)
    found = set()
    for text, element in blocks:
        value = signed_hash(text)
        for node in element.chain()[:-1]:
            found.add((node.key, SEEN, 0))
            found.add((node.key, TEXT, value))
            found.add((node.key, STYLE, node.style()))
    return signed_hash("\n".join(t for t, _ in blocks)), sorted(found)


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        pages = [page_features(html) for html in batch["html"]]
        yield pd.DataFrame({"host": batch["host"], "page": [p for p, _ in pages],
                            "features": [[{"node": n, "kind": k, "value": v} for n, k, v in f] for _, f in pages]})


def node_importance(pages: DataFrame) -> DataFrame:
    """Importance of every node of each site's style tree.

    ``pages`` has ``host`` and ``html``.  The result has ``host``, ``node``,
    ``pages`` (different pages with the node) and ``importance`` from 0 to 1.
    The fewer pages speak against a node, the closer its importance is to 1.
    """
    features = pages.mapInPandas(_features, "host string, page long, features array<struct<node:long,kind:int,value:long>>")
    once = features.dropDuplicates(["host", "page"]).select("host", F.inline("features"))
    counts = once.groupBy("host", "node", "kind", "value").agg(F.count("*").alias("n"))
    log_n, text, style = F.ln("n"), F.col("kind") == TEXT, F.col("kind") == STYLE
    nodes = counts.groupBy("host", "node").agg(
        F.max(F.when(F.col("kind") == SEEN, F.col("n"))).alias("pages"),
        F.avg(F.when(text, log_n)).alias("shared"),
        F.sum(F.when(style, F.col("n") * log_n)).alias("styled"), F.count_if(style).alias("styles"))
    full = F.ln("pages")
    content = 1 - F.col("shared") / full
    presentation = 1 - F.col("styled") / F.col("pages") / full
    weight = F.pow(F.lit(CONTENT_WEIGHT), "styles")
    measured = (1 - weight) * presentation + weight * content
    importance = F.when(F.col("pages") > 1, 1 - (1 - measured) * (1 - 1 / F.col("pages"))).otherwise(1.0)
    return nodes.select("host", "node", "pages", importance.alias("importance"))


def main_text(html: str | None, unimportant: frozenset[int] = frozenset()) -> str:
    """Text of a page without boilerplate, blocks parted by an empty line."""
    kept = [text for text, element in candidates(html)
            if not unimportant or not any(node.key in unimportant and node.tag not in TEXT_TAGS for node in element.chain())]
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``main_text`` to pages.

    A null or empty page, or one that is all boilerplate, has an empty text.
    Pages without a URL are treated as one site.  A column of ``pages`` called
    ``main_text`` is replaced.
    """
    sited = pages.withColumn("_host", page_host(F.col(url)))
    importance = node_importance(sited.select(F.col("_host").alias("host"), F.col(html).alias("html")))
    low = importance.where(F.col("importance") < LEAST_IMPORTANCE)
    low = written(low.groupBy("host").agg(F.collect_list("node").alias("_low")), "unimportant-nodes")

    @F.pandas_udf("string")
    def text_of(html: pd.Series, low: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, frozenset(() if n is None else n)) for h, n in zip(html, low, strict=True)], dtype=object)

    return (sited.join(low.withColumnRenamed("host", "_site"), F.col("_host") == F.col("_site"), "left")
            .withColumn("main_text", text_of(F.col(html), F.col("_low"))).drop("_host", "_site", "_low"))


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = extract_main_text(table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
