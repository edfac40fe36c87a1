"""Judging web addresses by rules and, beyond them, by what is known of similar addresses.

Per host the paths form a tree of templates. Segments that vary (with digits, or each on a
small share of the host's addresses) become wildcards. A second tree pools all hosts, and
stands above each host's own: a branch without labelled addresses inherits the share of
blocked ones from there, a branch whose share does not differ from its parent's beyond
chance is merged with it, and others are smoothed towards it. A template is rejected when
that share is high. Everything is built-in expressions: no Python runs on the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.llm.stages import written

#: A segment on less than this part of a host's addresses, at its place, is variable.
LEAST_SHARE = 1 / 50
#: Labelled addresses that the parent's share counts for, when a template's own share is smoothed.
PRIOR = 10.0
#: Tasks that the addresses of one host are dealt to, at most.
PARTS = 16
#: Smoothed share of blocked addresses from which a template is rejected.
REJECT_FROM = 0.8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lowered) and path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule (host, path, verdict) that fits, as a struct of rule and verdict; null when none does."""
    fits = None
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        on_host = (host == rule_host) | host.endswith(f".{rule_host}")
        found = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        condition = on_host & path.startswith(rule_path)
        fits = F.when(condition, found) if fits is None else fits.when(condition, found)
    return fits if fits is not None else F.lit(None).cast("struct<rule: string, verdict: string>")


def _segments(path: Column) -> Column:
    """The path's segments, those with digits as ``*``."""
    return F.transform(F.array_remove(F.split(path, "/"), ""), lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s))


def _templates(addresses: DataFrame, named: Sequence[str]) -> DataFrame:
    """Adds to ``addresses`` (host, segments, pages) the ``template``: its segments with ``*`` for the variable ones.

    ``named`` segments are never variable.
    """
    at_place = addresses.select("host", "pages", F.posexplode("segments").alias("place", "segment")).groupBy("host", "place", "segment").agg(F.sum("pages").alias("n"))
    at_place = written(at_place, "url-segments")
    whole = at_place.groupBy("host", "place").agg(F.sum("n").alias("whole"))
    # at most 1 / LEAST_SHARE for each place of a host
    usual = at_place.join(whole, ["host", "place"]).where(F.col("n") >= F.col("whole") * LEAST_SHARE)
    usual = usual.groupBy("host").agg(F.collect_set(F.struct("place", "segment")).alias("usual"))
    # addresses of one host are dealt to several tasks
    usual = usual.withColumn("part", F.explode(F.lit(list(range(PARTS)))))
    dealt = addresses.withColumn("part", F.pmod(F.xxhash64("segments"), F.lit(PARTS)).cast("int")).join(usual, ["host", "part"], "left")
    stays = lambda s, place: s.isin(list(named)) | F.array_contains("usual", F.struct(place.alias("place"), s.alias("segment")))
    return dealt.withColumn("template", F.transform("segments", lambda s, place: F.when(stays(s, place), s).otherwise("*"))).drop("part", "usual")


def _branches() -> Column:
    """The branches that lead to a template, first in the tree of all hosts (null), then in its host's own.

    They end after 1, 2, 4, 8 ... segments and with the whole template, so long paths have few.
    """
    size = F.size("template")
    depths = F.array_append(F.filter(F.lit([1 << k for k in range(30)]), lambda d: d < size), size)
    in_tree = lambda tree, host: F.transform(depths, lambda d: F.struct(F.lit(tree).alias("tree"), d.alias("depth"), host.alias("host"), F.slice("template", 1, d).alias("above")))
    return F.concat(in_tree(0, F.lit("")), in_tree(1, F.col("host")))


def rejected_templates(known: DataFrame, named: Sequence[str] = ()) -> DataFrame:
    """(host, segments) of addresses to reject, from rows host, segments, blocked (true, false or null: unlabelled)."""
    counts = known.groupBy("host", "segments").agg(F.count("*").alias("pages"), F.count("blocked").alias("n"), F.count_if("blocked").alias("bad"))
    addresses = written(_templates(written(counts, "url-addresses"), named), "url-templates")
    templates = addresses.groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    labelled, blocked = templates.agg(F.sum("n"), F.sum("bad")).first()
    overall = blocked / labelled if labelled else 0.0
    branches = written(templates.withColumn("branch", F.explode(_branches())), "url-branches")
    shares = branches.where("n > 0").groupBy("branch").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    above = branches.drop("n", "bad").join(shares, "branch").groupBy("host", "template").agg(
        F.sort_array(F.collect_list(F.struct("branch.tree", "branch.depth", F.col("n").cast("double").alias("n"), F.col("bad").cast("double").alias("bad")))).alias("line")
    )

    def step(share: Column, branch: Column) -> Column:
        alike = F.abs(branch.bad / branch.n - share) <= 2 * F.sqrt(share * (1 - share) / branch.n)
        return F.when(alike, share).otherwise((branch.bad + PRIOR * share) / (branch.n + PRIOR))

    rejected = above.where(F.aggregate("line", F.lit(float(overall)), step) >= REJECT_FROM).select("host", "template")
    return addresses.join(rejected, ["host", "template"]).select("host", "segments", F.lit("block").alias("learnt"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], labelled: DataFrame | None = None) -> DataFrame:
    """Allows or blocks every address of ``pages`` (page_id, url).

    ``rules`` are (host, path, verdict); a rule fits its host and all subdomains where the
    path starts with the rule's, and the longest decides. Other addresses are judged by the
    templates learnt from ``labelled`` (url, blocked), by default from the addresses that
    the rules decide; segments that a rule names keep branches of their own. Returns page_id, host, path, rule (null without one) and verdict.

    Null addresses and those without ``://`` have an empty host and path, and are allowed.
    Repeated rows are judged each; other columns are ignored. No rows give no rows.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("segments", _segments(F.col("path")))
    parsed = parsed.withColumn("fits", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        known = parsed.select("host", "segments", (F.col("fits.verdict") == "block").alias("blocked"))
    else:
        known = labelled.select(host.alias("host"), _segments(path).alias("segments"), "blocked")
    # written, so that the join knows its size
    rejected = written(rejected_templates(known, sorted({s for _, rule_path, _ in rules for s in rule_path.split("/") if s})), "rejected-templates")
    judged = parsed.join(rejected, ["host", "segments"], "left")
    return judged.select("page_id", "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", "learnt", F.lit("allow")).alias("verdict"))
