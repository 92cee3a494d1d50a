"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

All pages of a host are merged into one tree. Nodes that are identical across pages are boilerplate, and nodes that
vary are content. The tree is a table of nodes built by aggregation, so it scales to any number of pages per host.
Each page is then pruned using the importance scores of its nodes.

Cross-page variation cannot identify reader comments, which differ on every page, or boilerplate on single-page
hosts. A branch is therefore also pruned if its markup marks it as boilerplate or places it outside the article. If
the markup declares no article, the branch containing the page's title and most important text is used instead.
"""

import itertools
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import map_rows, sanitize_text
from riskloom.llm.html_outline import (
    ARTICLE,
    CLUTTER,
    MAIN,
    Branch,
    Outline,
    fingerprint,
)
from riskloom.llm.keys import (
    left_join_lookup,
    left_join_skewed,
    get_broadcast_threshold,
    row_key,
)
from riskloom.llm.urls import url_host
from riskloom.operators.joins import fits_broadcast
from riskloom.workspace import materialize

# Attenuating factor from the paper, applied per style: nodes with more styles give presentation more weight.
_ATTENUATION = 0.9
_NODE_FIELDS = ("node", "presentation", "content")
_SINGLE_PAGE_IMPORTANCE = (0.0, 1.0)


@dataclass(frozen=True)
class PruningConfig:
    """Pruning thresholds, as fractions of the importance of the page's most informative branch.

    The lower ``within`` threshold applies inside that branch or a declared article; ``beside`` applies elsewhere.
    """

    within: float = 0.35
    beside: float = 0.7
    trust_markup: bool = True


DEFAULT_PRUNING = PruningConfig()


def _extract_node_observations(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield, for each page, fingerprints of every node's style (its sequence of children) and text blocks."""
    for host, markup in rows:
        page = Outline(host, markup)
        styles = {
            branch.node: fingerprint(" ".join(branch.children))
            for branch in page.branches
        }
        texts = {
            (page.branches[i].node, False, fingerprint(text), len(text))
            for i, text in page.blocks
        }
        yield (
            [
                *((node, True, style, 1) for node, style in styles.items()),
                *sorted(texts),
            ],
        )


def build_style_tree(pages: DataFrame) -> DataFrame:
    """Compute ``presentation`` and ``content`` importance (0 to 1) for each ``node`` found on at least two pages.

    Both are entropies with the node's page count as the log base: 0 if all pages match, and 1 if all differ.
    Duplicate pages count once. Content importance is smoothed toward 1 with a prior weight of one page.
    """
    host_pages = pages.select(
        url_host(sanitize_text("url")).alias("host"), sanitize_text("html")
    )
    schema = "seen array<struct<node: bigint, is_style: boolean, variant: bigint, weight: bigint>>"
    variants = (
        map_rows(host_pages, _extract_node_observations, schema)
        .distinct()
        .selectExpr("inline(seen)")
        .groupBy("node", "is_style", "variant")
        .agg(F.count("*").alias("pages"), F.sum("weight").alias("weight"))
    )

    def mean_log_frequency_sql(condition: str) -> str:
        return f"sum(weight * ln(pages)) FILTER (WHERE {condition}) / sum(weight) FILTER (WHERE {condition})"

    nodes = variants.groupBy("node").agg(
        F.expr("sum(pages) FILTER (WHERE is_style) AS node_pages"),
        F.expr("count_if(is_style) AS styles"),
        F.expr(f"{mean_log_frequency_sql('is_style')} AS same_style"),
        F.expr(f"zeroifnull({mean_log_frequency_sql('NOT is_style')}) AS same_text"),
    )
    return nodes.filter("node_pages > 1").selectExpr(
        "node",
        f"(1 - pow({_ATTENUATION}, styles - 1)) * (1 - same_style / ln(node_pages)) AS presentation",
        "1 - same_text / ln(node_pages) * (node_pages - 1) / node_pages AS content",
    )


def _propagate_to_descendants(
    branches: Sequence[Branch], flags: Iterable[bool]
) -> list[bool]:
    propagated = list(flags)
    for i in range(1, len(branches)):
        propagated[i] |= propagated[branches[i].parent]
    return propagated


def _propagate_to_ancestors(
    branches: Sequence[Branch], flags: Iterable[bool]
) -> list[bool]:
    propagated = list(flags)
    for i in range(len(branches) - 1, 0, -1):
        propagated[branches[i].parent] |= propagated[i]
    return propagated


def _classify_branches_by_markup(
    branches: Sequence[Branch], trust_markup: bool
) -> tuple[list[bool], list[bool]]:
    """Return two masks: the branches eligible as main text, and the branches inside an article."""
    if not trust_markup:
        return [True] * len(branches), [False] * len(branches)
    in_article, in_main = (
        _propagate_to_descendants(branches, (b.role == role for b in branches))
        for role in (ARTICLE, MAIN)
    )
    # Wrappers of the main element or an article's title are not boilerplate, even if their names suggest it.
    anchors = (
        b.role == MAIN or (b.has_title and inside)
        for b, inside in zip(branches, in_article)
    )
    wrappers = _propagate_to_ancestors(branches, anchors)
    boilerplate = _propagate_to_descendants(
        branches,
        (
            b.role == CLUTTER and not is_wrapper
            for b, is_wrapper in zip(branches, wrappers)
        ),
    )
    for scope in (in_article, in_main, [True] * len(branches)):
        eligible = [
            inside and not is_boilerplate
            for inside, is_boilerplate in zip(scope, boilerplate)
        ]
        if any(b.chars for b in itertools.compress(branches, eligible)):
            break
    return eligible, in_article


def _find_titled_section(
    branches: Sequence[Branch], contains_core: Sequence[bool], titles: Iterable[bool]
) -> list[bool]:
    """Infer an undeclared article: mark the smallest subtree containing the core and a title, or else the whole page.

    Siblings with the same class, or matching ``section`` elements, are included as continuations.
    """
    contains_title = _propagate_to_ancestors(branches, titles)
    root_index = max(
        (
            i
            for i, has_title in enumerate(contains_title)
            if has_title and contains_core[i]
        ),
        default=0,
    )
    root = branches[root_index]
    sibling_key = (
        (root.parent, root.name) if root.name == "section" or "." in root.name else None
    )
    return _propagate_to_descendants(
        branches, (b is root or (b.parent, b.name) == sibling_key for b in branches)
    )


def prune_page(
    page: Outline, tree: Mapping[int, tuple[float, float]], config: PruningConfig
) -> str:
    """Return a page's text after pruning branches that score low relative to the core (most informative) branch."""
    branches = page.branches
    indices = range(len(page.branches))
    eligible, in_article = _classify_branches_by_markup(branches, config.trust_markup)
    presentation, content = zip(
        *(tree.get(branch.node, _SINGLE_PAGE_IMPORTANCE) for branch in branches),
        strict=True,
    )

    def compute_importance(
        index: int, informative_chars: float, total_chars: int
    ) -> float:
        ratio = informative_chars / total_chars if total_chars else 0.0
        return ratio + presentation[index] * (1 - ratio) if ratio else 0.0

    chars = [branch.chars * eligible[i] for i, branch in enumerate(branches)]
    weighted_chars = [
        max(chars[i] - branches[i].link_chars, 0) * content[i] for i in indices
    ]
    node_scores = [compute_importance(i, weighted_chars[i], chars[i]) for i in indices]
    core_index = max(indices, key=weighted_chars.__getitem__)
    if not node_scores[core_index]:
        return ""

    subtree_scores = [0.0] * len(branches)
    for i in reversed(indices[1:]):
        subtree_scores[i] = compute_importance(i, weighted_chars[i], chars[i])
        weighted_chars[branches[i].parent] += subtree_scores[i] * chars[i]
        chars[branches[i].parent] += chars[i]

    contains_core = _propagate_to_ancestors(
        branches, (i == core_index for i in indices)
    )
    in_main_content = _propagate_to_descendants(
        branches, (in_article[i] or i == core_index for i in indices)
    )
    thresholds = [
        node_scores[core_index] * (config.within if inside else config.beside)
        for inside in in_main_content
    ]
    pruned = _propagate_to_descendants(
        branches,
        (subtree_scores[i] < thresholds[i] and not contains_core[i] for i in indices),
    )
    retained = [node_scores[i] >= thresholds[i] and not pruned[i] for i in indices]
    titles = (
        b.has_title and is_retained and not in_article[core_index]
        for b, is_retained in zip(branches, retained)
    )
    in_scope = _find_titled_section(branches, contains_core, titles)
    return "\n".join(text for i, text in page.blocks if retained[i] and in_scope[i])


def _list_nodes(rows: Iterator[tuple]) -> Iterator[tuple]:
    for key, host, markup in rows:
        yield key, list({branch.node for branch in Outline(host, markup).branches})


def _with_page_nodes(pages: DataFrame, tree: DataFrame) -> DataFrame:
    """Add each page's style tree ``nodes``. Nodes of large hosts are salted to avoid join skew."""
    keyed = pages.withColumn("key", row_key("page_id", "host", "html"))
    schema = "key struct<id: bigint, content: bigint>, nodes array<bigint>"
    node_ids = materialize(
        map_rows(keyed.select("key", "host", "html"), _list_nodes, schema), "page-nodes"
    )
    matched = left_join_skewed(
        node_ids.select("key", F.explode("nodes").alias("node")), tree, "node", "key"
    ).dropna()
    page_trees = matched.groupBy("key").agg(
        F.collect_set(F.struct(*_NODE_FIELDS)).alias("nodes")
    )
    return left_join_lookup(keyed, materialize(page_trees, "page-trees"), "key").drop(
        "key"
    )


def extract_main_text(
    pages: DataFrame, config: PruningConfig = DEFAULT_PRUNING
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its ``html``, one line per block.

    Character references are decoded and whitespace within a block is collapsed. The text is empty for null HTML and
    for pages with only boilerplate or links. Pages without a host are treated as one site. IDs may be null or
    duplicated. The tree is broadcast if small enough, which avoids shuffling pages; otherwise it is joined.
    """
    spark = pages.sparkSession
    tree = materialize(build_style_tree(pages), "style-tree")
    url = F.make_valid_utf8("url").alias("url")
    df = pages.select(
        F.col("page_id").cast("bigint"),
        url,
        url_host(url).alias("host"),
        sanitize_text("html"),
    )
    if fits_broadcast(tree, get_broadcast_threshold(spark)):
        tree_lookup = {
            node: (presentation, content)
            for node, presentation, content in tree.collect()
        }
        df = df.withColumn(
            "nodes", F.lit(None).cast(f"array<{tree.schema.simpleString()}>")
        )
    else:
        tree_lookup, df = {}, _with_page_nodes(df, tree)
    broadcast_tree = spark.sparkContext.broadcast(tree_lookup)

    def extract(pages_with_nodes: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, page_url, host, markup, nodes in pages_with_nodes:
            page_tree = {
                entry["node"]: (entry["presentation"], entry["content"])
                for entry in nodes or ()
            }
            yield page_id, page_url, prune_page(
                Outline(host, markup), page_tree or broadcast_tree.value, config
            )

    return map_rows(df, extract, "page_id bigint, url string, text string")
