"""Find credentials in text with a random forest that removes false findings.

Everything here is DataFrame code: candidates, features and redaction are
built-in functions, and the forest is Spark's own.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.storage import stored

#: A name that a value is given to: words with few digits, before ``=`` or,
#: where the value is quoted, ``:`` or ``=>``. Padding at the end of a value is
#: not followed by another one.
NAME = (r"[_-]*+(?:[A-Za-z]++[0-9]{0,4}+(?![A-Za-z0-9])[_-]*+)++"
        r"(?:=|[ \t]++=[ \t]*+|[\"'`]?[ \t]*+(?::|=>)[ \t]*+(?=[\"'`]))[\"'`]?[A-Za-z0-9+/_$-]")

#: Names whose value may be a short password.
PASSWORD_NAMES = r"(?i:password|passwd|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key)"

#: What counts as a candidate: a value of 6 or more characters under such a name,
#: quoted or with a digit or sign in it; a password within a URL; what follows
#: ``Bearer``; and any run of 16 or more characters of keys and encodings that
#: is no name of another value.
#: The character before the first three is looked at once for all of them, and
#: each looks for a short sign before it before it looks for a name.
CANDIDATE = (
    r"(?<=[=: \t\"'`])(?:"
    rf"(?<=[=:][ \t]{{0,2}}[\"'`]?)(?=[^\s\"'`,;&]{{6}})(?<={PASSWORD_NAMES}[\"'`]?[ \t]{{0,2}}[=:][ \t]{{0,2}}[\"'`]?)(?:(?<=[\"'`])|(?=[^\s\"'`,;&]*[0-9!@#$%^*]))[^\s\"'`,;&]{{6,}}"
    r"|(?<=:)(?=[^\s/@]{3,64}@)(?<=://[^\s/:@]{1,40}:)[^\s/@]{3,}"
    r"|(?<=[Bb]earer )[A-Za-z0-9._~+/-]{16,}={0,2}"
    rf")|(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{{16}})(?!{NAME})[A-Za-z0-9+/_-]{{16,}}+={{0,2}}")

#: How keys of widespread services begin.
KEY_PREFIXES = "gh[opusr]_|github_pat_|glpat-|sk_live_|rk_live_|xox[abprs]-|AKIA|ASIA|AIza|npm_|pypi-"

#: Characters of text kept on either side of a candidate.
BEFORE, AFTER = 48, 24

#: Words that name a credential, and words that name other long numbers.
CREDENTIAL_WORDS = "token|secret|password|passwd|pwd|api[_-]?key|access[_-]?key|private[_-]?key|auth|bearer|credential"
OTHER_WORDS = "sha1|sha256|md5|checksum|commit|revision|uuid|guid|digest|etag|card|account|order|phone|isbn"

#: Words found inside identifiers, file names and placeholders but not keys.
DICTIONARY = ("example|sample|test|data|file|image|index|user|name|version|release|config|default|update|report|"
              "page|item|list|type|value|table|model|build|final|copy|photo|video|document")

#: Findings that the forest is fitted on at most, of each kind.
SAMPLE_ROWS = 10_000

TREES, DEPTH, SEED = 20, 6, 11

FEATURES = ("length", "digit_share", "letter_share", "distinct_characters", "case_changes", "kind_changes", "dictionary_share",
            "in_path", "in_url_login", "known_prefix", "named_credential", "named_other", "assigned", "quoted")


def candidates(documents: DataFrame) -> DataFrame:
    """Every candidate with its neighbourhood: ``doc_id, place, found, before,
    after``. A text is cut at its candidates once, not searched for each; a
    candidate next to another has that one in its neighbourhood."""
    text, place, none = F.col("text"), F.col("place"), F.lit("")
    parts = documents.select(F.col("doc_id").cast("long"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("found"), text)
    before = F.concat(F.coalesce(F.get("all", place - 1), none), F.get("gaps", place))
    after = F.concat(F.get("gaps", place + 1), F.coalesce(F.get("all", place + 1), none))
    # A filter on ``found`` would be moved below it and search every text twice;
    # one on the exploded rows is not.
    return (parts.withColumn("gaps", F.when(F.size("found") > 0, F.split(text, CANDIDATE, -1)))
            .select("doc_id", "gaps", F.col("found").alias("all"), F.posexplode_outer("found").alias("place", "found")).where("place is not null")
            .select("doc_id", "place", "found", F.right(before, F.lit(BEFORE)).alias("before"), F.left(after, F.lit(AFTER)).alias("after")))


def describe(found: DataFrame) -> DataFrame:
    """Add the forest's features to candidates."""
    value, before, after = F.col("found"), F.col("before"), F.col("after")
    length = F.length(value).cast("double")

    def count(pattern: str, of: Column = value) -> Column:
        return F.regexp_count(of, F.lit(pattern)).cast("double")

    def has(of: Column, pattern: str) -> Column:
        return of.rlike(pattern).cast("double")

    login = F.least(has(before, r"://[^\s/:@]{1,40}:$"), has(after, "^@"))
    return found.withColumns({
        "length": length,
        "digit_share": count("[0-9]") / length,
        "letter_share": count("[A-Za-z]") / length,
        "distinct_characters": F.size(F.array_distinct(F.split(value, ""))).cast("double") / length,
        "case_changes": count("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])") / length,
        "kind_changes": count("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])") / length,
        "dictionary_share": (length - F.length(F.regexp_replace(F.lower(value), DICTIONARY, ""))) / length,
        "in_path": F.greatest(has(value, "/[^/]+/"), has(before, r"(://[^\s?#]*|[/\\.])$")) * (1 - login),
        "in_url_login": login,
        "known_prefix": has(value, f"^({KEY_PREFIXES})"),
        "named_credential": has(before, f"(?i)({CREDENTIAL_WORDS})\\W{{0,6}}$"),
        "named_other": has(before, f"(?i)({OTHER_WORDS})\\W{{0,6}}$"),
        "assigned": has(before, r"([=:]\s*[\"'`]?|[Bb]earer )$"),
        "quoted": F.least(has(before, "[\"'`]$"), has(after, "^[\"'`]")),
    })


def rule_labels(described: DataFrame) -> DataFrame:
    """Label findings where the text itself says what they are: assigned under a
    credential's name, a login within a URL or a key of a known service (1), or
    named otherwise, in a path, all digits, or a loose run of letters (0). All others
    stay unlabelled, for the forest to judge by their likeness to these."""
    label = (F.when(F.expr("(named_credential = 1 and assigned = 1 and digit_share < 1) or in_url_login = 1 or known_prefix = 1"), 1.0)
             .when(F.expr("named_other = 1 or in_path = 1 or digit_share = 1 or (assigned = 0 and quoted = 0 and digit_share < 0.1)"), 0.0))
    return described.withColumn("label", label).where("label is not null")


def train_filter(labelled: DataFrame) -> PipelineModel | None:
    """Fit the forest on labelled findings: ``FEATURES`` and ``label`` (1 for
    true). About ``SAMPLE_ROWS`` of each kind are used, chosen by a hash, so no
    task sends more than its share. There is no forest where only one kind is
    labelled."""
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    drawn = F.pmod(F.xxhash64("doc_id", "place"), F.lit(1 << 40))
    kinds = [labelled.where((F.col("label") == kind) & (drawn < F.lit(int(min(1, SAMPLE_ROWS / counts.get(kind, 1)) * (1 << 40))))) for kind in (0.0, 1.0)]
    sample = stored(kinds[0].union(kinds[1]).select(*FEATURES, "label"), "findings")
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="sqrt")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(sample)


def scan_secrets(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Score every candidate secret of every text.

    ``labelled`` holds reviewed findings as ``train_filter`` takes them; without
    it the findings that ``rule_labels`` can tell are used, and where those are
    all of one kind the rules decide alone.

    Returns ``doc_id, place`` (number of the candidate in its text), ``found,
    before, after, probability, secret``. Texts without candidates, null or
    empty, have no rows. Copies of a row repeat their findings.
    """
    described = stored(describe(candidates(documents)), "candidates")
    model = train_filter(rule_labels(described) if labelled is None else labelled)
    if model is None:
        chance = F.greatest(F.col("named_credential") * F.col("assigned") * (F.col("digit_share") < 1).cast("double"), "in_url_login", "known_prefix")
        scored = described.withColumn("probability", chance)
    else:
        scored = model.transform(described).withColumn("probability", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select("doc_id", "place", "found", "before", "after", "probability", (F.col("probability") > 0.5).alias("secret"))


def redact_secrets(documents: DataFrame, findings: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace the secrets among ``findings`` in their documents' texts. All
    rows and columns stay."""
    secrets = findings.where("secret").groupBy(F.col("doc_id").alias("owner")).agg(F.collect_set("found").alias("all"))
    whole = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.col("text").alias("plain"))
    longest_first = F.array_sort(F.coalesce("all", F.array().cast("array<string>")), lambda a, b: F.length(b) - F.length(a))
    text = F.aggregate(longest_first, F.col("plain"), lambda done, x: F.replace(done, x, F.lit(mark)))
    return whole.join(secrets, F.col("own_id") == F.col("owner"), "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")
