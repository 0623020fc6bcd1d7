"""Find secrets with a trigram index that spares most texts most patterns.

Every pattern is turned into a Boolean query over the three-letter strings
that each of its matches must contain: alternatives of which one must be
there with all its trigrams.  An inverted index lists, per trigram, the
documents that hold it; joining queries and postings leaves the candidates
of each rule, and only these are searched with the pattern itself.  Rules
without mandatory trigrams search every text.  Only Spark expressions touch
the texts.

Odd input: a null or empty text holds nothing; rows without a doc_id share
candidates, as do repeated rows, which changes no result since every
candidate is verified in its own text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.llm.columns import let, span_list
from tallykit.llm.storage import saved
from tallykit.sources.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: a pattern, and the least length of one of its groups (0: all of it)."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: Kinds every scan reports: assigned values, access keys, long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        12,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    # Runs shorter than 16 are never secrets, so the pattern skips them itself.
    SecretRule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 16),
)

#: Published formats of further credentials.
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN (?:RSA |EC |OPENSSH |DSA )?PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

#: Beyond this many alternatives a part of a pattern counts as "anything".
_MOST_ALTERNATIVES = 64

#: Character classes up to this size are spelled out as alternatives.
_SMALL_CLASS = 8


def _readings(nodes: Iterable) -> list[tuple[str, ...]]:
    """Ways to read a parsed pattern, each a tuple of texts that must stand in a match."""
    readings: list[tuple[str, ...]] = [("",)]
    for op, value in nodes:
        name = str(op)
        if name == "LITERAL":
            parts = [(chr(value).lower(),)]
        elif name == "IN" and len(value) <= _SMALL_CLASS and all(str(o) == "LITERAL" for o, _ in value):
            parts = [(chr(c).lower(),) for _, c in value]
        elif name == "SUBPATTERN":
            parts = _readings(value[3])
        elif name == "BRANCH":
            parts = [r for branch in value[1] for r in _readings(branch)]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            parts = [("",), *_readings(value[2])]
        elif name in ("AT", "ASSERT", "ASSERT_NOT"):
            continue
        else:
            parts = [("", "")]  # some text that is not known
        if len(readings) * len(parts) > _MOST_ALTERNATIVES:
            parts = [("", "")]
        readings = [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in product(readings, parts)]
    return list(dict.fromkeys(readings))


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of lower-case trigrams; each match holds all trigrams of at least one.

    Empty if some match may hold no trigram that is known.
    """
    from re import _parser

    alternatives = []
    for reading in _readings(_parser.parse(pattern)):
        grams = sorted({text[i : i + 3] for text in reading for i in range(len(text) - 2)})
        if not grams:
            return []
        alternatives.append(grams)
    implied = lambda a: any(set(b) < set(a) for b in alternatives)
    return [a for i, a in enumerate(alternatives) if not implied(a) and a not in alternatives[:i]]


def trigram_postings(documents: DataFrame, grams: Sequence[str]) -> DataFrame:
    """(trigram, doc_id) for every listed trigram that a lower-cased text holds."""
    wanted = F.array(*[F.lit(g) for g in grams])
    held = let(F.lower("text"), lambda text: F.filter(wanted, lambda g: F.contains(text, g)))
    return documents.select("doc_id", F.explode(held).alias("trigram"))


def rule_candidates(postings: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query a document satisfies."""
    clauses = [
        (kind, number, gram, len(grams))
        for kind, alternatives in queries.items()
        for number, grams in enumerate(alternatives)
        for gram in grams
    ]
    table = postings.sparkSession.createDataFrame(clauses, "kind string, alternative int, trigram string, needed int")
    return (
        postings.distinct()
        .join(F.broadcast(table), "trigram")  # one row per trigram of the rules
        .groupBy("doc_id", "kind", "alternative", "needed")
        .count()
        .where("count = needed")
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(text: Column, rule: SecretRule) -> Column:
    """Spans (start, end, kind) of a rule's matches, in code points."""
    state = "struct<at:int,spans:array<struct<start:int,end:int,kind:string>>>"

    def located(found: Column) -> Column:
        def step(seen: Column, m: Column) -> Column:
            start = seen["at"] + F.length(m["before"])
            end = start + F.length(m["match"])
            span = F.struct(start.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"))
            spans = F.when(F.length(m["value"]) >= rule.least, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
            return F.struct(end.alias("at"), spans.alias("spans")).cast(state)

        nothing = F.array().cast("array<struct<start:int,end:int,kind:string>>")
        return F.aggregate(found, F.struct(F.lit(0).alias("at"), nothing.alias("spans")).cast(state), step)["spans"]

    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    between = F.slice(F.split(text, rule.pattern), F.lit(1), F.size(matches))
    found = F.arrays_zip(between.alias("before"), matches.alias("match"), values.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), let(found, located)).otherwise(none)


def find_secrets(documents: DataFrame, rules: Sequence[SecretRule] = (*BASE_RULES, *MORE_RULES)) -> DataFrame:
    """(doc_id, spans): all matches of all rules in every text, as structs (start, end, kind)."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    grams = sorted({g for alternatives in queries.values() for grams in alternatives for g in grams})
    postings = saved(trigram_postings(texts, grams), "trigram-postings")
    candidates = saved(rule_candidates(postings, queries).withColumnRenamed("doc_id", "candidate"), "secret-candidates")
    searched = texts.join(candidates, texts["doc_id"].eqNullSafe(candidates["candidate"]), "left")
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    found = [
        F.when(F.array_contains("kinds", rule.kind), _spans(F.col("text"), rule)).otherwise(none)
        if queries[rule.kind]
        else _spans(F.col("text"), rule)
        for rule in rules
    ]
    return searched.select("doc_id", F.concat(*found).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each base kind, their checksum, and all spans."""
    base, kinds = [r.kind for r in BASE_RULES], [r.kind for r in (*BASE_RULES, *MORE_RULES)]
    own = F.filter("spans", lambda s: s["kind"].isin(base))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(number, base),
        F.sha2(span_list(own, kinds), 256).alias("base_sha256"),
        span_list(F.col("spans"), kinds).alias("spans"),
    )
