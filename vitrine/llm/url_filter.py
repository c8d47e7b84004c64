"""URL filter: explicit host and path rules first, then a tree of path templates for all other pages.

The tree is grown from the root of each host, one path segment at a time. A segment with enough pages of
its own becomes a branch; the rare rest is taken as variable and becomes one wildcard. Branches whose
labelled pages look statistically alike are merged. A template is rejected when most of its labelled pages are
blocked, with the share smoothed towards that of all pages (a half at most), so that a template needs
evidence to be rejected. Pages that a rule decides serve as labelled examples. Where a host has too few of
them for a template, those of its domains and then of all hosts count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text import map_batches, read_table, stored

#: Verdict of every host and path beginning; the longest that fits a page decides.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Pages below a segment that make it a branch, as ``MIN_LABELLED`` labelled ones do; other segments are variable.
MIN_PAGES = 5
#: Merged segments that a template's name spells out.
NAMES_SHOWN = 16
#: Labelled pages that the overall share weighs as much as, and the smoothed share above which templates are rejected.
PRIOR_PAGES, MAX_BLOCKED = 4.0, 0.5
#: Labelled pages that make a segment a branch and let it be compared, and the score from which two shares differ.
MIN_LABELLED, DIFFERENT = 5, 1.96


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, up to its query or fragment; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str] = RULES) -> Column:
    """The longest rule that fits: its host or a subdomain, and a path that begins like the rule's."""
    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}"), F.lit(rule))

    return F.coalesce(*(fits(r) for r in sorted(rules, key=len, reverse=True)), F.lit(None).cast("string"))


def merge_alike(branches: list[dict]) -> dict[str, str]:
    """Names for the branches of one node: those with enough labelled pages and alike blocked shares are joined.

    Branches are taken in the order of their shares; one joins the group before it unless a test of two
    proportions tells them apart.
    """
    groups: list[list] = []
    for b in sorted((b for b in branches if b["labelled"] >= MIN_LABELLED), key=lambda b: (b["blocked"] / b["labelled"], b["segment"])):
        if groups:
            names, labelled, blocked = groups[-1]
            share = (blocked + b["blocked"]) / (labelled + b["labelled"])
            error = math.sqrt(share * (1 - share) * (1 / labelled + 1 / b["labelled"]))
            if abs(blocked / labelled - b["blocked"] / b["labelled"]) <= DIFFERENT * error:
                groups[-1] = [[*names, b["segment"]], labelled + b["labelled"], blocked + b["blocked"]]
                continue
        groups.append([[b["segment"]], b["labelled"], b["blocked"]])
    return {b["segment"]: b["segment"] for b in branches} | {s: name for names, _, _ in groups for name in [_joined(sorted(names))] for s in names}


def _joined(names: list[str]) -> str:
    """One name for merged segments; a long list is written as its first and last, which no other group has."""
    return "|".join(names if len(names) <= NAMES_SHOWN else [names[0], "…", names[-1]])


def _branch_names(children: DataFrame) -> DataFrame:
    """``domain, template, segment, name`` for branches with enough labelled pages to be compared."""
    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [(r["domain"], r["template"], s, name) for r in batch.to_pylist() for s, name in merge_alike(r["branches"]).items()]
        return pa.record_batch([pa.array([r[i] for r in rows], pa.string()) for i in range(4)], ["domain", "template", "segment", "name"])

    nodes = children.groupBy("domain", "template").agg(F.collect_list(F.struct("segment", "labelled", "blocked")).alias("branches"))
    return map_batches(nodes, scan, "domain string, template string, segment string, name string")


def domains_of(host: Column) -> Column:
    """Where a page's template is looked up, closest first: its host alone (written ``host/``), the host with its
    subdomains, each domain above it, and all hosts (empty)."""
    names = F.split(host, r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(names) + 1), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    return F.array_distinct(F.concat(F.array(F.concat(host, F.lit("/"))), above))


def paths_by_depth(paths: DataFrame) -> int:
    """The number of segments that at least ``MIN_PAGES`` of the ``paths(depth)`` have; the most any has if there
    are fewer paths."""
    deepest = paths.orderBy(F.desc("depth")).limit(MIN_PAGES).agg(F.min("depth")).first()[0]
    return deepest or 0


def path_templates(pages: DataFrame) -> DataFrame:
    """The template of every distinct ``host, path`` of ``pages(host, path, blocked)``, with ``share``, its
    smoothed share of blocked pages. ``blocked`` is 1 or 0 for labelled pages, else null.

    A tree is grown for each host, each domain and all hosts together. ``share`` is that of the closest one where the
    page's template has at least ``MIN_LABELLED`` labelled pages, else of the closest with any, else null; one where the
    page's sections are branches goes before one where they are among the variable rest.
    """
    trimmed = F.regexp_replace(F.regexp_replace("path", "/+", "/"), "^/|/$", "")
    paths = pages.groupBy("host", "path").agg(F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).cast("long").alias("blocked"))
    split = paths.withColumns({"segments": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "/")), "template": F.lit("")})
    state = stored(split.select("*", F.posexplode(domains_of(F.col("host"))).alias("distance", "domain")), "paths")
    labelled, blocked = state.filter("distance = 0").agg(F.sum("labelled"), F.sum("blocked")).first()
    # Where fewer paths go on than a branch needs, all that follows is variable.
    deepest = paths_by_depth(split.select(F.size("segments").alias("depth")))
    for level in range(deepest):
        inner = state.withColumn("segment", F.get("segments", F.lit(level)))
        below = F.sum((F.size("segments") > level + 1).cast("long"))  # the last segment names a page, not a section
        children = inner.filter("segment is not null").groupBy("domain", "template", "segment").agg(below.alias("pages"), F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
        compared = F.col("labelled") >= MIN_LABELLED
        own = children.filter(~compared & (F.col("pages") >= MIN_PAGES)).select("domain", "template", "segment", F.col("segment").alias("name"))
        names = _branch_names(children.filter(compared)).union(own)
        step = F.when(F.col("segment").isNull(), F.lit("")).otherwise(F.concat(F.lit("/"), F.coalesce("name", F.lit("*"))))
        state = stored(inner.join(names, ["domain", "template", "segment"], "left").withColumn("template", F.concat("template", step)).select(*state.columns), "paths")
    rest = F.repeat(F.lit("/*"), F.greatest(F.lit(0), F.size("segments") - deepest))
    state = state.withColumn("template", F.concat("template", rest))
    prior = min(MAX_BLOCKED, blocked / labelled) if labelled else 0.0
    share = (F.sum("blocked") + PRIOR_PAGES * prior) / (F.sum("labelled") + PRIOR_PAGES)
    known = state.groupBy("domain", "template").agg(share.alias("share"), F.sum("labelled").alias("evidence"))
    variable = F.regexp_count("template", F.lit(r"/\*(?=/)"))
    closest = F.min(F.when(F.col("evidence") > 0, F.struct(F.col("evidence") < MIN_LABELLED, variable, "distance", "share")))
    return state.select("host", "path", "distance", "domain", "template").join(known, ["domain", "template"]).groupBy("host", "path").agg(
        F.max(F.when(F.col("distance") == 0, F.col("template"))).alias("template"), closest["share"].alias("share"))


def judge(pages: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, share`` for every row of ``pages(page_id, url)``.

    ``share`` is null, and the page allowed, where no labelled page anywhere has its template.
    A null URL, or one without ``://``, has an empty host and path and is judged like a host of its own. Rows
    that repeat are judged alike; an empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    labelled = stored(parsed.withColumn("ruled", ruled), "page-rules")
    templates = path_templates(labelled.select("host", "path", (F.col("ruled") == "block").cast("int").alias("blocked")))
    learned = F.when(F.col("share") > MAX_BLOCKED, "block").otherwise("allow")
    return labelled.join(templates, ["host", "path"]).select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "template", "share")


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL."""
    return judge(read_table(spark, folder, "pages"))
