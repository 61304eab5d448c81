"""URL filtering by the path templates of each host.

Rules decide the URLs they fit.  Other URLs are labelled by their pages: one with
hardly any text, or with the same text over and over, counts as blocked.  The
labels judge URLs through each host's tree of path templates: below a host, a
segment that takes many values becomes a wildcard; a template whose labels do
not differ clearly from those of its parent is merged with it; and a template is
rejected when the smoothed share of blocked URLs among its labelled ones is too
high.  Where nothing is labelled, nothing is known, whatever the rest of the host
is like.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlake.llm.words import free_name

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Segments that are told apart; what follows them counts as one more segment.
DEPTH = 3
#: A place in a path is a wildcard if more values than this stand there,
#: with fewer than WILDCARD_REPEATS URLs for each on average.
WILDCARD_VALUES = 8
WILDCARD_REPEATS = 20
#: Templates merge with their parent unless their shares differ by so many standard errors.
DIFFERENT = 2.0
#: Blocked share where no URL is labelled, and the labelled URLs that a parent's share counts for.
PRIOR_SHARE = 0.3
PRIOR_WEIGHT = 5.0
MAX_BLOCKED = 0.5

#: A page is poor if it has fewer words, or if more of its windows of so many words are repeats.
MIN_PAGE_WORDS = 20
PAGE_WINDOW = 8
MAX_REPEATED = 0.3


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; both empty for a null or a text without `://`."""
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, r"://([^/?#]*)", 1), _UPPER, _UPPER.lower())
    return host, F.regexp_extract(text, r"://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, or nulls.

    A rule is a verdict and a host with a path, such as ("block", "net/es/").
    It fits the host and its subdomains where the path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, pattern in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = pattern.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + rest))
        rule = F.when(fits, F.lit(pattern)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def poor_page(html: Column) -> Column:
    """Whether a page has too little text of its own once scripts, styles and tags are gone; null for a null page."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>", " ")

    def judged(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - PAGE_WINDOW + 1)
        windows = F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, PAGE_WINDOW)))
        repeated = 1 - F.size(F.array_distinct(windows)) / F.size(windows)
        return F.when(F.size(words) < MIN_PAGE_WORDS, True).otherwise(repeated > MAX_REPEATED)

    # As an element of an array, the words are split once and not once per window.
    split = F.array(F.regexp_extract_all(text, F.lit(r"\S+"), 0))
    return F.when(html.isNotNull(), F.get(F.transform(split, judged), F.lit(0)))


def _shape(path: Column) -> Column:
    """The segments of a path, with runs of digits as one sign and everything beyond DEPTH as one segment."""
    parts = F.split(F.regexp_replace(F.regexp_replace(path, "^/", ""), "[0-9]+", "#"), "/", DEPTH + 1)
    return F.concat(parts, F.array_repeat(F.lit(""), DEPTH + 1 - F.size(parts)))


def template_shares(urls: DataFrame) -> DataFrame:
    """(host, shape, template, share) for urls (host, shape, blocked): the smoothed blocked share per template.

    blocked is 1 or 0 where a URL is labelled, else null.  A template's share is
    never above that of its own labelled URLs; without any it is PRIOR_SHARE.
    """
    tree = urls.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("n"), F.count("blocked").alias("labelled"), F.sum("blocked").alias("bad")
    )
    tree = tree.fillna(0, ["bad"]).withColumn("template", F.lit("")).checkpoint()
    for level in range(DEPTH + 1):
        value = F.get("shape", F.lit(level))
        values = tree.groupBy("host", "template").agg(F.approx_count_distinct(value).alias("values"), F.sum("n").alias("all"))
        wild = (F.col("values") > WILDCARD_VALUES) & (F.col("all") < WILDCARD_REPEATS * F.col("values"))
        joined = tree.join(values, ["host", "template"])
        step = F.concat("template", F.lit("/"), F.when(wild, "*").otherwise(value))
        tree = joined.withColumn("template", step).drop("values", "all")
    tree = tree.checkpoint()

    # From the host over its first segments down to its templates, each smoothed towards the one above.
    tree = tree.withColumn("branch", F.split("template", "/")[1])
    share = F.lit(PRIOR_SHARE)
    for number, keys in enumerate((["host"], ["host", "branch"], ["host", "template"])):
        counts = tree.groupBy(*keys).agg(F.sum("bad").alias("b"), F.sum("labelled").alias("l"))
        tree = tree.join(counts, keys)
        own = (F.col("b") + PRIOR_WEIGHT * share) / (F.col("l") + PRIOR_WEIGHT)
        error = F.sqrt(share * (1 - share) / F.greatest("l", F.lit(1))) + 1 / (F.col("l") + 1)
        merged = F.abs(own - share) <= DIFFERENT * error
        smoothed = F.when(F.col("l") == 0, PRIOR_SHARE).when(merged, share).otherwise(own)
        labels = F.when(F.col("l") > 0, F.col("b") / F.col("l"))
        tree = tree.withColumns({f"share{number}": smoothed, "labels": labels}).drop("b", "l")
        share = F.col(f"share{number}")
    return tree.select("host", "shape", "template", F.least(share, "labels").alias("share"))


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", html: str | None = None, result: str = "url_check"
) -> DataFrame:
    """pages with a struct: host, path, rule (or null), template, blocked_share and verdict (allow or block).

    pages needs url; other columns pass through, except one named as result,
    which is replaced.  html names the column of the pages themselves; without
    it, and where it is null, only URLs that a rule fits are labelled.  A null
    URL or one without `://` has an empty host and path and is judged with the
    others like it.  Repeated rows count each, and are judged alike.  Without
    any label, nothing is blocked.  An empty table gives an empty result.
    """
    host, path = host_and_path(F.col(url))
    own = free_name(pages, "url_parts")
    parts = pages.withColumn(own, F.struct(host.alias("host"), path.alias("path")))
    rule, verdict = fitting_rule(F.col(own)["host"], F.col(own)["path"], rules)
    shape = _shape(F.col(own)["path"])
    parts = parts.withColumn(own, F.struct(f"{own}.*", rule.alias("rule"), verdict.alias("verdict"), shape.alias("shape")))

    blocked = F.when(F.col(own)["verdict"].isNotNull(), F.col(own)["verdict"] == "block")
    blocked = (blocked.otherwise(poor_page(F.col(html))) if html else blocked).cast("int")
    shares = template_shares(parts.select(f"{own}.host", f"{own}.shape", blocked.alias("blocked")))
    names = {c: free_name(parts, f"template_{c}") for c in shares.columns}
    shares = shares.select(*[F.col(c).alias(n) for c, n in names.items()])
    on = [F.col(own)[c] == F.col(names[c]) for c in ("host", "shape")]
    out = parts.join(shares, reduce(Column.__and__, on), "left")
    method = F.when(F.col(names["share"]) > MAX_BLOCKED, "block").otherwise("allow")
    check = F.struct(
        f"{own}.host",
        f"{own}.path",
        f"{own}.rule",
        F.col(names["template"]).alias("template"),
        F.col(names["share"]).alias("blocked_share"),
        F.coalesce(F.col(own)["verdict"], method).alias("verdict"),
    )
    return out.withColumn(result, check).drop(own, *names.values())
