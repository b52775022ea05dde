"""Extract the main text of web pages by comparing each host's pages in a site style tree.

No task loads an entire site. Each tree is stored as a table of nodes built with partial aggregation, and each page
is joined only to the nodes of its own layout. Pages are parsed once.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions import alias_columns
from tellerwatch.llm import dom, style_tree
from tellerwatch.llm.batches import chunk_ranges
from tellerwatch.llm.columns import url_host, utf8
from tellerwatch.llm.staging import staging_folder
from tellerwatch.operators.skew import broadcast_if_small, aggregate_for_skew_join
from tellerwatch.storage.workspace import materialize

_PARSED_SCHEMA = "dom string, features array<struct<node: long, is_style: boolean, feature: long, chars: long>>"
_FEATURE_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "is_style": pa.bool_(),
        "feature": pa.int64(),
        "chars": pa.int64(),
    }
)


def _parse(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for sites, pages in batches:
        for chunk in chunk_ranges(pages):
            parsed = []
            for site, html in zip(sites[chunk].to_pylist(), pages[chunk].to_pylist()):
                page = dom.parse(html.decode("utf-8-sig", "replace"))
                annotated_page = (
                    page,
                    style_tree.node_keys(page, site),
                    style_tree.boilerplate_mask(page),
                )
                parsed.append(
                    (
                        json.dumps(annotated_page, ensure_ascii=False),
                        style_tree.features(*annotated_page),
                    )
                )
            yield pa.array(
                parsed,
                pa.struct({"dom": pa.string(), "features": pa.list_(_FEATURE_TYPE)}),
            )


def _prune(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for pages, profiles in batches:
        for chunk in chunk_ranges(pages):
            texts, tree_cache = [], {}
            for page_json, profile_json in zip(
                pages[chunk].to_pylist(), profiles[chunk].to_pylist()
            ):
                if profile_json not in tree_cache:
                    profile = json.loads(profile_json)
                    nodes = {
                        node.pop("node"): style_tree.Node(**node)
                        for node in profile["nodes"]
                    }
                    tree_cache[profile_json] = nodes, profile["threshold"]
                page, keys, is_boilerplate = json.loads(page_json)
                texts.append(
                    "\n\n".join(
                        style_tree.main_blocks(
                            dom.Page(*page),
                            keys,
                            is_boilerplate,
                            *tree_cache[profile_json]
                        )
                    )
                )
            yield pa.array(texts, pa.string())


def _importance(weight: Column, n_pages: Column) -> Column:
    """Compute 1 minus the weighted mean entropy of a node's features across its pages, using log base `n_pages`."""
    entropy = F.try_divide(
        F.sum(weight * F.log("pages")), F.sum(weight) * F.log(n_pages)
    )
    return F.when(
        F.sum(weight) > 0, F.round(1 - F.coalesce(entropy, F.lit(0.0)), 9)
    ).otherwise(0.0)


def parse_pages(
    pages: DataFrame, id_column: str, url_column: str, html_column: str
) -> DataFrame:
    """Return each page's `id`, `url`, `site`, parsed `dom` and the `features` it contributes to its site's tree."""
    host = url_host(url_column)
    html = utf8(html_column)
    site = F.shiftrightunsigned(
        F.when(host == "", F.xxhash64(html)).otherwise(F.xxhash64(host)), 1
    )
    rows = pages.select(
        *alias_columns(id=F.col(id_column), url=F.col(url_column), site=site, html=html)
    )
    return rows.select(
        "id",
        "url",
        "site",
        F.inline(F.array(F.arrow_udf(_parse, _PARSED_SCHEMA)("site", "html"))),
    )


def site_style_trees(parsed: DataFrame) -> DataFrame:
    """Aggregate importance scores and sizes per `site` and `node`. Identical pages are counted once."""
    distinct_pages = parsed.select("site", "features").distinct()
    by_feature = distinct_pages.select("site", F.inline("features")).groupBy(
        "site", "node", "is_style", "feature"
    )
    feature_stats = by_feature.agg(
        *alias_columns(pages=F.count("*"), chars=F.sum("chars"))
    )
    pages_in_style = F.when(F.col("is_style"), F.col("pages"))
    n_pages = F.sum(pages_in_style)
    aggregates = {
        "styles": F.count_if("is_style"),
        "presentation": _importance(pages_in_style, n_pages),
        "content": _importance(F.col("chars"), n_pages),
        "chars_per_page": F.sum("chars") / n_pages,
        "chars": F.sum("chars"),
    }
    return feature_stats.groupBy("site", "node").agg(*alias_columns(**aggregates))


def _layout() -> Column:
    return F.filter("features", lambda feature: feature["is_style"])["node"]


def _layout_nodes(parsed: DataFrame, trees: DataFrame) -> DataFrame:
    """Join each `layout` (a distinct list of nodes) to the rows for those nodes in `trees`."""
    layouts = parsed.select("layout", _layout().alias("nodes")).distinct()
    return layouts.select("layout", F.explode("nodes").alias("node")).join(
        trees.drop("site"), "node"
    )


def _layout_profiles(nodes: DataFrame, threshold: float) -> DataFrame:
    """Build a profile per layout that lists its nodes, each with the main-text importance used as its baseline.

    A layout's main text is its highest-weighted node. A node shared by several layouts uses whichever of their main
    texts has the highest site-wide weight, so a template is still treated as boilerplate on a page with no content.
    """
    importance = F.greatest("content", F.lit(style_tree.MIN_IMPORTANCE))
    text_stats = F.struct(
        *alias_columns(mass=F.col("chars") * importance, content=F.col("content"))
    )
    main_text = F.max(
        F.struct(
            *alias_columns(weight=F.col("chars_per_page") * importance, text=text_stats)
        )
    )["text"]
    with_main_text = nodes.join(
        aggregate_for_skew_join(nodes, ["layout"], {"main_text": main_text}), "layout"
    )
    with_baseline = nodes.join(
        aggregate_for_skew_join(
            with_main_text, ["node"], {"main_importance": F.max("main_text")["content"]}
        ),
        "node",
    )
    node_list = F.collect_list(F.struct("node", *style_tree.Node._fields))
    profile = F.to_json(
        F.struct(*alias_columns(threshold=F.lit(threshold), nodes=node_list))
    )
    return with_baseline.groupBy("layout").agg(
        *alias_columns(profile=profile, n_nodes=F.count("*"))
    )


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each row's id, URL and `text`: its article blocks in document order, separated by blank lines.

    A branch is pruned if its importance is strictly below `threshold` times that of the main text of the layouts
    containing it. If nothing remains, an explicit article or main element is used as its own baseline. Identical
    pages count once towards importance. If containers tie on weight, the first is selected as the article.

    Null or empty HTML and template-only pages produce empty text. Pages are parsed in full regardless of length or
    depth. A page without a host is treated as its own site, so its boilerplate is detected from markup alone.
    Duplicate rows are preserved. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    with staging_folder(pages.sparkSession, "style-trees") as folder:
        parsed = parse_pages(pages, id_column, url_column, html_column)
        parsed = materialize(parsed.withColumn("layout", F.xxhash64(_layout())))
        nodes = materialize(_layout_nodes(parsed, site_style_trees(parsed)), folder)
        profiles = materialize(_layout_profiles(nodes, threshold))
    n_nodes = profiles.agg(F.sum("n_nodes")).first()[0] or 0
    prune_udf = F.arrow_udf(_prune, "string")
    return parsed.join(
        broadcast_if_small(profiles.drop("n_nodes"), n_nodes), "layout"
    ).select(
        F.col("id").alias(id_column),
        F.col("url").alias(url_column),
        prune_udf("dom", "profile").alias("text"),
    )
