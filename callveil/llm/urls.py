"""Classify URLs with explicit rules, falling back to path templates learned from labelled URLs.

Each host gets a tree of path templates. Clearly variable segments, such as numbers and dates, become typed wildcards.
At each level, branches whose labels do not differ significantly from their siblings' are merged into a single `*`
branch, which pools the counts of their subtrees. A template's purity is its fraction of bad labels, smoothed towards
its parent's purity.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.llm.documents import WORD
from callveil.scale.joins import attach
from callveil.session import materialize_as_table

ALLOW, BLOCK = "allow", "block"

# Patterns for the variable parts of a lowercase path, most specific first.
WILDCARDS = {
    "{uuid}": r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    "{date}": r"\d{4}-\d\d-\d\d",
    "{hex}": r"\b(?=[0-9]*+[a-f])(?=[a-f]*+[0-9])[0-9a-f]{12,}+\b",
    "{num}": r"\d+",
}

_BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
_COUNT_COLUMNS = ("urls", "labelled", "bad", "shapes")


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for growing template trees and blocking templates.

    A branch stays unmerged if it has no siblings, or if it has at least `min_urls` URLs and its bad rate is at least
    `min_z` standard errors from its siblings'. The parent's purity is a prior with a weight of `smoothing` labels. There
    is no depth limit: a node splits as long as it has enough URLs, with both labels, for a branch to be significant.
    After that, the remaining path is treated as one segment. Templates with a purity of at least `max_purity` are blocked.
    """

    min_urls: int = 5
    min_z: float = 2.58
    smoothing: float = 4.0
    max_purity: float = 0.6

    def __post_init__(self):
        if self.smoothing <= 0:
            raise ValueError("smoothing must be positive")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity` for each row of `pages`.

    `pages` has `page_id`, `url` and the boolean label `bad`, which is null for unlabelled pages. The host runs from
    the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased, and the path from there to `?` or `#`.
    Both are empty if the URL is null or has no `://`; such URLs share a separate tree. Paths are never truncated.

    The longest matching rule sets the verdict, with ties resolved in favour of blocking. If no rule matches, the
    template's purity is used. Duplicate rows are each counted and classified. A host with no labels has null purity and
    is allowed. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule must {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parsed = pages.select("page_id", "bad", host.alias("host"), path.alias("path"))
    parsed = materialize_as_table(
        parsed.withColumn(
            "shape", F.concat("host", F.lit("/"), _normalize_path(F.col("path")))
        ),
        "urls",
    )

    scored = attach(
        parsed, learn_path_templates(parsed, settings), "shape", ["page_id"]
    )
    scored = scored.withColumn("fitting", _longest_matching_rule(rules))
    template_verdict = F.when(F.col("purity") >= settings.max_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("fitting.verdict", template_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "fitting.rule", verdict, "template", "purity"
    )


def learn_path_templates(parsed: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Learn the `template` and `purity` of each `shape`. URLs are aggregated first, so later steps use only counts."""
    counts = [
        F.count("*").alias("urls"),
        F.count("bad").alias("labelled"),
        F.count_if("bad").alias("bad"),
    ]
    shapes = parsed.groupBy("shape", F.col("host").alias("template")).agg(
        *counts, F.lit(1).alias("shapes")
    )
    shapes = materialize_as_table(
        shapes.withColumn("rest", F.substr("shape", F.length("template") + 2)),
        "url-shapes",
    )
    global_bad_rate = shapes.agg(F.try_divide(F.sum("bad"), F.sum("labelled"))).first()[
        0
    ]

    roots = shapes.groupBy("template").agg(*_sum_counts())
    purity = F.when(
        F.col("labelled") > 0,
        _smoothed_bad_rate(F.lit(global_bad_rate).cast("double"), settings),
    )
    nodes = materialize_as_table(roots.withColumn("purity", purity), "url-nodes")
    leaves = []
    while not leaves or not shapes.isEmpty():
        assigned_shapes, nodes = _grow_tree_level(shapes, nodes, settings)
        leaves.append(
            assigned_shapes.filter(F.isnull("rest")).select(
                "shape", "template", "purity"
            )
        )
        shapes = assigned_shapes.filter(F.isnotnull("rest")).drop("purity")
    return reduce(DataFrame.union, leaves)


def label_pages(
    pages: DataFrame, min_words: int = 30, min_letter_ratio: float = 0.8
) -> DataFrame:
    """Assign weak labels to crawled pages (`page_id`, `url`, `html`) so the next crawl can learn which URLs to skip.

    A page is `bad` if its full visible text has too few words or too low a ratio of letters; the URL is not considered.
    It takes many bad pages, not just one, to block a template. Null HTML gives a null label, and empty HTML is bad. Rows
    are labelled independently, other columns are ignored regardless of name, and empty input returns no rows.
    """
    visible_text = pages.select(
        "page_id",
        "url",
        F.regexp_replace("html", _BOILERPLATE_PATTERN, " ").alias("text"),
    )
    char_count = F.length(F.translate("text", " \t\n\v\f\r", ""))
    non_letter_count = F.regexp_count("text", F.lit(r"[^\p{L}\p{M}\s]"))
    is_bad = (F.regexp_count("text", F.lit(WORD)) < min_words) | (
        char_count - non_letter_count < min_letter_ratio * char_count
    )
    return visible_text.select("page_id", "url", is_bad.alias("bad"))


def _normalize_path(path: Column) -> Column:
    """Lowercase a path, replace its variable parts with wildcards and drop empty segments."""
    generalized = reduce(
        lambda text, name: F.regexp_replace(text, WILDCARDS[name], name),
        WILDCARDS,
        F.lower(path),
    )
    return F.array_join(F.array_remove(F.split(generalized, "/"), ""), "/")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def matches_url(rule: Column) -> Column:
        in_domain = F.endswith(
            F.concat(F.lit("."), "host"), F.concat(F.lit("."), rule["host"])
        )
        return in_domain & F.startswith("path", rule["path"])

    ranked = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    rule_array = F.array(
        *(F.struct(*map(F.lit, (rule.host + rule.path, *rule))) for rule in ranked)
    )
    return F.get(
        F.filter(
            rule_array.cast(
                "array<struct<rule string, host string, path string, verdict string>>"
            ),
            matches_url,
        ),
        0,
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _smoothed_bad_rate(prior: Column, settings: TemplateSettings) -> Column:
    return (F.col("bad") + settings.smoothing * prior) / (
        F.col("labelled") + settings.smoothing
    )


def _grow_tree_level(
    shapes: DataFrame, nodes: DataFrame, settings: TemplateSettings
) -> tuple[DataFrame, DataFrame]:
    """Assign each shape to a child node, and return the updated shapes and the child nodes.

    `rest` is null for shapes that have reached a leaf. Fully consumed paths form a separate leaf.
    """
    url_count, labelled_count, bad_count, remaining_path = map(
        F.col, ("urls", "labelled", "bad", "rest")
    )
    has_evidence = (
        (url_count > settings.min_urls)
        & (labelled_count >= settings.min_z**2)
        & bad_count.between(1, labelled_count - 1)
    )
    should_split = (has_evidence & (F.col("shapes") > 1)).alias("splits")
    parents = nodes.select(
        "template", F.struct(*_COUNT_COLUMNS, "purity", should_split).alias("parent")
    )
    should_descend = F.col("parent.splits") & (remaining_path != "")
    segment = (
        F.when(should_descend, F.substring_index(remaining_path, "/", 1))
        .when(remaining_path != "", remaining_path)
        .alias("segment")
    )
    branch_columns = {
        "branch": F.struct("template", segment),
        "rest": F.when(should_descend, F.substr(remaining_path, F.length(segment) + 2)),
    }
    branched_shapes = (
        attach(shapes, parents, "template", ["shape"])
        .withColumns(branch_columns)
        .drop("template")
    )

    pooled_rate = F.try_divide("parent.bad", "parent.labelled")
    sibling_label_count = F.col("parent.labelled") - labelled_count
    rate_diff = F.try_divide(bad_count, labelled_count) - F.try_divide(
        F.col("parent.bad") - bad_count, sibling_label_count
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.try_divide(
            "parent.labelled", labelled_count.cast("double") * sibling_label_count
        )
    )
    is_significant = (url_count >= settings.min_urls) & (
        F.try_divide(rate_diff * rate_diff, variance) >= settings.min_z**2
    )
    child_segment = F.when(
        is_significant | (url_count == F.col("parent.urls")), F.col("branch.segment")
    ).otherwise("*")
    child_template = F.concat_ws(
        "/",
        "branch.template",
        F.when(F.col("branch.segment").isNotNull(), child_segment),
    )
    branches = materialize_as_table(
        branched_shapes.groupBy("branch", "parent")
        .agg(*_sum_counts())
        .withColumn("template", child_template),
        "url-branches",
    )

    # A child with all of its parent's labels inherits the parent's purity, since smoothing would count them twice.
    purity = F.when(sibling_label_count == 0, F.col("parent.purity")).otherwise(
        _smoothed_bad_rate(F.col("parent.purity"), settings)
    )
    children = branches.groupBy("template", "parent").agg(*_sum_counts())
    children = materialize_as_table(
        children.select("template", *_COUNT_COLUMNS, purity.alias("purity")),
        "url-nodes",
    )
    assigned_shapes = attach(
        branched_shapes.drop("parent"),
        branches.select("branch", "template"),
        "branch",
        ["shape"],
    ).drop("branch")
    return (
        materialize_as_table(
            attach(
                assigned_shapes,
                children.select("template", "purity"),
                "template",
                ["shape"],
            ),
            "url-shapes",
        ),
        children,
    )
