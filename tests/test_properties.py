"""Parsers and tokenizer agree with plain-Python statements of the same rules.

Lines are generated at random from an alphabet rich in separators, digits,
signs, points, letters and white space, so malformed lines are frequent.
"""

from __future__ import annotations

import random
import re

import regex
from pyspark.sql import functions as F

from tallykit.functions.text import words
from tallykit.sources.marks import check_mark_lines
from tallykit.sources.ratings import validate_ratings

WS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
INTEGER = re.compile(r"[+-]?[0-9]+")


def py_int(text, bits):
    s = text.strip(WS) if text is not None else None
    if s is None or not INTEGER.fullmatch(s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def py_decimal(text):
    s = text.strip(WS) if text is not None else None
    return float(s) if s is not None and DECIMAL.fullmatch(s) else None


def py_rating(line):
    parts = line.split("::") + [None] * 4
    u, m, r, t = py_int(parts[0], 32), py_int(parts[1], 32), py_decimal(parts[2]), py_int(parts[3], 64)
    n_fields = len(line.split("::"))
    if n_fields < 4:
        reason = "fields"
    elif u is None:
        reason = "user_id"
    elif m is None:
        reason = "movie_id"
    elif r is None:
        reason = "rating"
    elif t is None:
        reason = "ts"
    elif r not in [i / 2 for i in range(1, 11)]:
        reason = "range"
    else:
        reason = None
    return u, m, r, t, reason


def random_lines(seed, n, pieces):
    rng = random.Random(seed)
    return ["".join(rng.choice(pieces) for _ in range(rng.randrange(0, 12))) for _ in range(n)]


def test_rating_parse_matches_rules(spark):
    pieces = ["::", ":", "1", "23", "4.5", "3", "0", "-", "+", ".", " ", "\t", "\xa0", "x", "NA", "9999999999", "e", "　"]
    lines = random_lines(1, 1500, pieces) + ["1::2::3::4", " 1 :: 2 :: 3.5 :: 4 ", "1::2::5.::9"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id bigint, value string")
    got = {
        r["line_id"]: (r["user_id"], r["movie_id"], r["rating"], r["ts_seconds"], r["reason"])
        for r in validate_ratings(df).collect()
    }
    for i, line in enumerate(lines):
        assert got[i] == py_rating(line), repr(line)


def test_mark_parse_matches_rules(spark):
    pieces = [",", "Ana", " ", "\t", "6", "6.5", ".", "x", "NP", "7,00", " "]
    lines = random_lines(2, 1500, pieces)
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id bigint, value string")
    got = {r["line_id"]: (r["student"], r["score"], r["reason"]) for r in check_mark_lines(df).collect()}
    for i, line in enumerate(lines):
        if line.strip(WS) == "":
            assert i not in got
            continue
        parts = line.split(",")
        score = py_decimal(parts[1]) if len(parts) > 1 else None
        reason = "fields" if len(parts) < 2 else ("mark" if score is None else None)
        want = (parts[0].strip(WS), score, reason)
        assert (got[i][0], got[i][1], got[i][2]) == want, repr(line)


def test_words_match_python_unicode_regex(spark):
    pieces = ["Señor", " ", "MÁS", "a_b", "17", "'", "x²", "½", "Ⅻ", "ΛΌΓΟΣ", "ß", "é", "-", "\xa0", "Ñu", "ǅ", "İ"]
    texts = random_lines(3, 800, pieces)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id bigint, value string")
    got = {r["id"]: r["w"] for r in df.select("id", words(F.col("value")).alias("w")).collect()}
    word = regex.compile(r"[\p{L}\p{N}_]+")
    for i, text in enumerate(texts):
        assert got[i] == word.findall(text.lower()), repr(text)
