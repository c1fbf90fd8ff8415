"""Cashtags, tokens and templates of odd texts, and a cheap filter of lines."""

import re

from pyspark.sql import functions as F

from sparkfold.functions.cashtags import cashtag_tokens, first_cashtag
from sparkfold.functions.text import tokens
from sparkfold.plans.talk import message_template
from sparkfold.sources.messages import parse_messages

# Made-up texts for the test.
TEXTS = ["", " ", "$abc", " $ABC, x$ABC $abcdef $AB\r", "$A $B\t$A\x0b$c/d http://e/$f", "a/b$c / $ $$ $$AB", "\u00e4$AB \u00a0$AB $\u00df",
         "x" * 50_000 + " $Z", "$5.00 and/or $x\n$y", "/$ $/ //"]


def test_texts_match_plain_splitting(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    t = F.col("t")
    for r in df.select("t", tokens(t).alias("words"), first_cashtag(t).alias("first"), cashtag_tokens(t).alias("tags"), message_template(t).alias("template")).collect():
        words = [w for w in re.split("[ \t\r\n\f\x0b]+", r.t) if w]
        upper = [w for w in re.split("[ \t\r\n\f\x0b]+", r.t.upper()) if w]
        tags = [w for w in upper if re.fullmatch(r"\$[A-Z]{1,5}", w)]
        assert (r.words, r.tags, r.first) == (words, tags, tags[0] if tags else None)
        assert r.template == ["$" if "$" in w else "/" if "/" in w else w for w in upper]


def test_accepted_lines_are_found_without_splitting_them(spark):
    lines = spark.createDataFrame([("a", "1\t2\t$X\tc")], "file string, line string")
    plan = parse_messages(lines)._jdf.queryExecution().optimizedPlan().toString()
    conditions = [part for part in plan.split("\n") if "Filter" in part]
    assert conditions and not any("split(" in c or "regexp_replace(" in c for c in conditions)


def test_a_filter_on_the_tag_searches_once(spark):
    lines = spark.createDataFrame([("a", "1\t2\t$X\tc")], "file string, line string")
    plan = parse_messages(lines).where("ticker is not null")._jdf.queryExecution().optimizedPlan().toString()
    conditions = " ".join(part for part in plan.split("\n") if "Filter" in part)
    assert conditions.count("upper(") == 1
