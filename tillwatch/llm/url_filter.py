"""Classify URLs with explicit rules, falling back to a per-host tree of path templates.

Numbers and long identifiers in a path are replaced with wildcards first. The tree is then built level by level:

- Branches with few pages are treated as variable segments, such as titles, and become the wildcard `*`.
- A branch with no significant difference in labels from a sibling with more labelled pages merges into it, as `~sibling`.

Merged branches pool their labels at deeper levels. A template is blocked if nearly all its labelled pages are
unwanted. The tree is built from counts per distinct path shape, so no host is collected into a single task.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from tillwatch.llm.rows import restore_columns, stash_columns, with_group_aggregates
from tillwatch.operators.joins import lookup_join
from tillwatch.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*+)([^?#]*+)"
_IDENTIFIER_PATTERN = (
    r"(?<![0-9A-Za-z])(?=[A-Fa-f-]{0,36}+[0-9])[0-9A-Fa-f][0-9A-Fa-f-]{15,}+"
)
_SHAPE_KEY = ["host", "shape"]
_PARENT_KEY = ["host", "template"]
_COUNT_COLUMNS = ("pages", "labelled", "unwanted")


class Rule(NamedTuple):
    """An allow or block rule for the prefix `path` on `host` (lowercase) and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parameters for learning path templates.

    `levels` is the maximum depth; the last level holds the rest of the path. A branch needs `min_pages` pages to keep
    its name, and as many labelled pages to be compared. Branches within `max_z` standard errors merge. A template's
    purity is its unwanted rate, smoothed with `prior_pages` per class; it is blocked at `min_purity` or above.
    """

    levels: int = 5
    min_pages: int = 10
    max_z: float = 2.0
    prior_pages: float = 2.0
    min_purity: float = 0.8

    def learn(self, shapes: DataFrame) -> DataFrame:
        """Compute `template` and `purity` per `host` and `shape` from the `pages`, `labelled` and `unwanted` counts."""
        segments = F.slice(split("shape", "/", self.levels + 1), 2, self.levels)
        shapes = checkpoint(shapes.withColumn("template", lit("")))
        (depth,) = shapes.agg(zeroifnull(F.max(array_size(segments)))).first()
        for level in range(depth):
            level_df = shapes.withColumn("segment", get(segments, level))
            level_df = lookup_join(
                level_df,
                self._named_branches(level_df),
                [*_PARENT_KEY, "segment"],
                "left",
            )
            suffix = when(col("segment").isNotNull(), coalesce("name", lit("*")))
            shapes = checkpoint(
                level_df.select(
                    *_SHAPE_KEY,
                    *_COUNT_COLUMNS,
                    concat_ws("/", "template", suffix).alias("template"),
                )
            )
        purity = try_divide(
            F.sum("unwanted") + self.prior_pages,
            F.sum("labelled") + 2 * self.prior_pages,
        )
        return with_group_aggregates(
            shapes, _PARENT_KEY, ["shape"], {"purity": purity}
        ).select(*_SHAPE_KEY, "template", "purity")

    def _named_branches(self, level_df: DataFrame) -> DataFrame:
        """Return the `name` of every non-wildcard branch."""
        counts = (
            level_df.dropna()
            .groupBy(*_PARENT_KEY, "segment")
            .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        )
        is_comparable = col("labelled") >= self.min_pages
        # Group siblings by majority label, so each is compared with the most-labelled sibling of its own class.
        majority_label = when(is_comparable, 2 * col("unwanted") > col("labelled"))
        branches = counts.where(col("pages") >= self.min_pages).withColumn(
            "side", majority_label
        )
        aggregates = {
            "best": F.max(struct("labelled", "segment", "unwanted")),
            "siblings": F.count("*"),
        }
        branch_stats = with_group_aggregates(
            branches, [*_PARENT_KEY, "side"], ["segment"], aggregates
        )
        should_merge = when(
            is_comparable & (col("siblings") > 1), self._alike(col("best"))
        )
        name = when(should_merge, concat(lit("~"), "best.segment")).otherwise(
            col("segment")
        )
        return branch_stats.select(*_PARENT_KEY, "segment", name.alias("name"))

    def _alike(self, other: Column) -> Column:
        """Check whether two branches have similar unwanted rates, using a two-proportion z-test."""
        sample_size = col("labelled")
        other_sample_size = other["labelled"]
        pooled = (col("unwanted") + other["unwanted"]) / (
            sample_size + other_sample_size
        )
        difference = (
            col("unwanted") / sample_size - other["unwanted"] / other_sample_size
        )
        return difference * difference <= self.max_z**2 * pooled * (1 - pooled) * (
            1 / sample_size + 1 / other_sample_size
        )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    unwanted: Column | None = None,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Add each page's `host`, `path`, `rule`, `verdict` ('allow' or 'block'), `template` and the template's `purity`.

    The longest rule matching a `url` sets the verdict (the first, on ties); if none matches, its template
    does. Templates are learnt from `unwanted`, a boolean that is null for unlabelled pages. Null labels
    fall back to the matching rule's verdict. A template without labels is allowed.

    A null url, or one without '://', has an empty host and path. All rows are counted and returned, including
    duplicates, and no id is needed. If siblings tie on labelled pages, the last by name is the merge target.
    """
    host, path = (
        coalesce(regexp_extract("url", _URL_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = stash_columns(
        pages, host=host, path=path, label=lit(unwanted).cast("boolean")
    )
    shape = regexp_replace(
        regexp_replace("path", _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    parsed = parsed.withColumns({"shape": shape, "fit": _match_longest_rule(rules)})

    label = coalesce("label", col("fit.verdict") == BLOCK)
    counts = [
        count.alias(name)
        for name, count in zip(
            _COUNT_COLUMNS, (F.count("*"), F.count(label), count_if(label))
        )
    ]
    classified = lookup_join(
        parsed, tree.learn(parsed.groupBy(*_SHAPE_KEY).agg(*counts)), _SHAPE_KEY
    )

    template_verdict = when(col("purity") >= tree.min_purity, BLOCK).otherwise(ALLOW)
    classified = classified.withColumns(
        {"rule": col("fit.rule"), "verdict": coalesce("fit.verdict", template_verdict)}
    )
    return restore_columns(
        classified, pages, "host", "path", "rule", "verdict", "template", "purity"
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
