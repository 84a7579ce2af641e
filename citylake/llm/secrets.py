"""Credentials in texts: candidate strings judged by a random forest, and their redaction.

Everything runs as column expressions on each text's own row, without a shuffle. A pattern finds
long strings wherever they stand, and shorter ones where a credential is expected: after a name
such as ``password``, and before the ``@`` of an address with a login. Most of them are harmless:
long words, identifiers, paths, checksums, placeholders. A random forest tells them apart by the
string's length, its changes between character classes, how much of it a dictionary covers,
whether it lies in a path, and the words beside it. The trees become nested conditions inside the
query.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm.storage import stored
from citylake.llm.warc import base32_of_hex

# A credential's name is a whole word, or a whole part of a name such as ``dbPassword`` or
# ``api_key_2``: "Author" and "Monkey" are none. A plain "key" may be anything's.
NAME = (
    r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
    r"(?i:pass(?:word|wd|wort|phrase|code)?|pwd|secret|token|credentials?|auth(?:orization)?"
    r"|(?:api|access|secret|private|signing|encryption|master|account|auth|client|service)[_-]?key)(?:[0-9]{1,4}|[_-][A-Za-z0-9]{1,12})?(?![A-Za-z0-9])"
)
# Such a name, and what stands between it and the value. The lookahead passes over words without
# such a sign at little cost.
NAMED = (
    r"""(?<![A-Za-z0-9+/_.-])(?=[A-Za-z0-9+/_.-]++["']?\s{0,2}[:=])"""
    rf"[A-Za-z0-9+/_.-]{{0,64}}?{NAME}"
    r"""["']?\s{0,2}(?:=>|:=|[=:])\s{0,2}(?i:(?:bearer|basic)\s)?"""
)
LOGIN = r"://[^\s/:@]{0,64}:"
# A value without quotes ends at a blank, a tag or the next setting. The group gives nothing back, so
# that values of any length need no stack.
BARE = r"""(?!["'])(?:(?![&;,]\s?\w{1,30}=|</?[A-Za-z])\S){6,}+"""
# Marks after such a value are not its own.
MARKS = """.,;:)]}"'"""
CANDIDATE = (
    rf"""{NAMED}(?:"[^\s"]{{6,}}|'[^\s']{{6,}}|{BARE})|{LOGIN}[^\s/]+(?=@)"""
    r"|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}"
)
# The part of a candidate before its value.
LEAD = rf"""^(?:{NAMED}["']?(?=\S{{6}})|{LOGIN})"""
# Characters before and after a candidate that count as its surroundings.
BEFORE, AFTER = 60, 10
THRESHOLD = 0.5
REDACTED = "[REDACTED]"
TREES, DEPTH, EXAMPLES = 15, 9, 16000

# Words that identifiers, file names and addresses are made of.
DICTIONARY = (
    "about account admin album archive article asset backup batch blog book build cache category chapter chart check "
    "class client code color comment common component config content copy count country css data date default demo "
    "detail doc document download draft edit email entry error event example export feature feed field file filter "
    "final folder font form forum gallery group guide header help history home html icon image import index info item "
    "language layout level library link list local log login main manual map master media menu message method model "
    "module month name network news note notes number object order output page part photo picture player post preview "
    "print product profile project public query range record region release report request result review sample "
    "search section series server service session setting shop site size source start state static status step store "
    "story style summary support system table target task template test text theme thread thumb time title tool topic "
    "type update upload user value version video view volume web week widget window year "
    "boolean change changed empty enter false forgot forgotten hidden incorrect integer invalid missing must never none "
    "null optional password please required reset secret string token true undefined unknown wrong your"
).split()


def _share(pattern: str, text: Column) -> Column:
    """Share of the characters of ``text`` that matches of ``pattern`` cover."""
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.length(text)


def features(text: Column, before: Column, after: Column) -> dict[str, Column]:
    """What the forest sees of a candidate and its surroundings."""
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    changes = r"(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[0-9A-Z])|(?<=[A-Z])(?=[0-9a-z])"
    return {
        "length": F.length(text).cast("double"),
        "transitions": F.regexp_count(text, F.lit(changes)) / F.length(text),
        "digits": _share("[0-9]", text),
        "capitals": _share("[A-Z]", text),
        "separators": _share("[+/_-]", text),
        "symbols": _share("[^A-Za-z0-9+/_-]", text),
        "consonants": _share("[b-df-hj-np-tv-xzB-DF-HJ-NP-TV-XZ]{4,}", text),
        "variety": F.size(F.array_distinct(F.split(text, ""))) / F.length(text),
        "dictionary": _share("|".join(sorted(DICTIONARY, key=len, reverse=True)), F.lower(text)),
        "access_key": flag(text.rlike("^A[KS]IA[A-Z0-9]{16}$")),
        "reference": flag(text.rlike(r"^(\$[{(]|\$[A-Z_]+$|<|\{|\[|%\w+%|[*.xX_-]+$)|\w[(\[]")),
        "login": flag(before.rlike(r"://[^\s/:@]*:$") & after.startswith("@")),
        "in_path": flag(before.rlike(r"(://|www\.|[/\\.@])\S*$")),
        "assigned": flag(before.rlike(r"""[=:]\s{0,2}["']?$""")),
        "quoted": flag(before.rlike("""["']$""") & after.rlike("""^["']""")),
        "named_secret": flag(before.rlike(rf"(?:{NAME}|\b(?i:key|bearer|basic))\W{{0,6}}$")),
        "named_other": flag(before.rlike(r"(?i)\b(sha\d*|md5|commit|revision|uuid|guid|id|checksum|digest|hash|build|version|order|phone|card|isbn)\W{0,4}$")),
    }


def labelled_findings(spark: SparkSession, rows: int = EXAMPLES) -> DataFrame:
    """Made-up findings ``text, before, after, label``: credentials in the forms that services
    issue (1), and strings that are often mistaken for them (0)."""
    hexes = F.sha2(F.col("id").cast("string"), 256)
    base32 = base32_of_hex(F.sha1(F.col("id").cast("string").cast("binary")))
    base64 = F.regexp_replace(F.base64(F.unhex(hexes)), "=", "")
    word = lambda i: F.element_at(F.array(*map(F.lit, DICTIONARY)), (F.pmod(F.hash("id", F.lit(i)), F.lit(len(DICTIONARY))) + 1).cast("int"))
    n = lambda size: F.substring(F.regexp_replace(F.conv(F.substring(hexes, 1, 15), 16, 10), "^", "9"), 1, size)
    dashed = F.regexp_replace(F.substring(hexes, 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    short = F.substring(hexes, 1, 40)
    size = lambda low, high: (F.pmod(F.hash("id", F.lit("size")), F.lit(high - low + 1)) + low).cast("int")
    pick = lambda i, *values: F.element_at(F.array(*map(F.lit, values)), (F.pmod(F.hash("id", F.lit(f"pick{i}")), F.lit(len(values))) + 1).cast("int"))
    letters = F.translate(base64, "0123456789+/", "qWzRtYpSdFgH")
    # Made-up words from common syllables: as passwords with digits and signs, as prose without.
    syllables = "an ber con der ed en er ge heit hou in ing ion ka la lo ment mo ne on ou que ra re sch st ta th ti tion ung ver".split()
    spoken = lambda low, high: F.array_join(F.slice(F.array(*(pick(f"s{i}", *syllables) for i in range(high))), F.lit(1), size(low, high)), "")
    human = F.concat(F.initcap(spoken(2, 3)), pick("m", "", "&", "!", "_", "#", "$", "."), F.substring(n(9), 3, 3), pick("e", "", "x", "!", "Z", "?"))
    mixed = F.concat(F.substring(base64, 1, size(3, 12)), pick("m", "&", "!", "", "#", "7", "%"), F.substring(letters, 20, 4))
    named = pick("n", "password=", "pwd: ", "db_password = ", "the secret: ", "auth=", "passwd=")
    camel = F.concat(word(1), F.initcap(word(2)), F.initcap(word(3)), F.initcap(word(4)))
    forms = [
        (1, "see ", F.concat(F.lit("AKIA"), F.substring(base32, 1, 16)), " "),
        (1, "the password=", F.substring(hexes, 1, 18), " "),
        (1, 'token = "', short, '"'),
        (1, "api_key: ", F.substring(base64, 1, 32), "\n"),
        (1, "Authorization: Bearer ", base64, "\n"),
        (1, 'secret_key="', F.substring(base64, 1, 40), '"'),
        (1, "use ", F.concat(F.lit("ghp_"), F.substring(F.regexp_replace(base64, "[+/]", "x"), 1, 36)), " "),
        (1, "see ", F.concat(pick("a", "AKIA", "ASIA"), F.translate(F.substring(base32, 1, 16), "234567", "QWXZKV")), " "),
        (1, "and ", F.concat(pick("a", "AKIA", "ASIA"), F.translate(F.substring(base32, 9, 16), "234567", "AEIOUN")), "."),
        (1, "api_key: ", F.substring(letters, 1, 40), "\n"),
        (1, "use ", F.substring(letters, 1, size(24, 40)), " "),
        (1, "and ", base64, " "),
        (1, named, human, " "),
        (1, named, mixed, " "),
        (1, F.concat(named, F.lit('"')), human, '"'),
        (1, named, F.lower(F.substring(letters, 1, size(6, 14))), " "),
        (1, named, spoken(3, 4), " "),
        (1, "postgres://service:", human, "@db/x"),
        (1, "https://someone:", F.substring(mixed, 1, size(3, 12)), "@host/"),
        (1, "redis://bob:", F.concat(spoken(2, 3), F.substring(n(9), 3, 2)), "@db/x"),
        (1, "amqp://bob:", spoken(2, 4), "@db/x"),
        (0, named, pick("w", *DICTIONARY), " "),
        (0, named, F.concat(word(1), pick("j", "-", "_", ".", ""), word(2)), " "),
        (0, named, F.concat(pick("r", "${", "os.environ[", "get_", "<", "{{", "config."), word(1), pick("c", "}", "]", "()", ">", "}}", "(x)")), " "),
        (0, named, pick("h", "******", "********", "xxxxxxxx", "......", "$PASSWORD", "$DB_SECRET"), " "),
        (0, "the ", spoken(7, 14), " "),
        (0, pick("p", "Author: ", "Keywords: ", "Turkey: ", "Monkey: ", "Passengers: ", "Key: "), F.initcap(spoken(7, 10)), pick("q", " ", ",", "\n")),
        (0, "", F.initcap(spoken(7, 14)), " "),
        (0, "!! ", F.upper(spoken(7, 14)), "!!"),
        (0, "call ", camel, "("),
        (0, "the ", F.concat_ws("/", spoken(2, 4), word(2), word(3), word(4)), " "),
        (0, "the ", F.concat_ws("-", spoken(3, 6), word(2), word(3)), " "),
        (0, "\n", F.repeat(pick("l", "-", "_", "=-", "+-"), 20), "\n"),
        (0, "id ", dashed, " "),
        (0, "in ", dashed, "."),
        (0, "commit ", short, " "),
        (0, "sha256: ", hexes, "\n"),
        (0, "https://example.com", F.concat(F.lit("/"), word(1), F.lit("/"), word(2), F.lit("-"), n(4), F.lit("/"), word(3)), " "),
        (0, "the ", F.concat_ws("-", word(1), word(2), n(4), word(3)), " "),
        (0, "call ", F.concat_ws("_", word(1), word(2), word(3), n(2)), "("),
        (0, "number ", n(16), " "),
        (0, "and ", F.concat(word(1), word(2), word(3), n(3)), " "),
    ]
    # Conditions, since an array would make every form for every row.
    form = F.col("id") % len(forms)
    made = F.coalesce(
        *(
            F.when(form == i, F.struct(t.alias("text"), (b if isinstance(b, Column) else F.lit(b)).alias("before"), F.lit(a).alias("after"), F.lit(y).alias("label")))
            for i, (y, b, t, a) in enumerate(forms)
        )
    )
    return spark.range(rows).select(made.alias("f")).select("f.*")


def train_forest(findings: DataFrame) -> str:
    """Fit the forest to findings as :func:`labelled_findings` gives them; returns its trees as
    Spark prints them. ``findings`` must hold both labels and fit a training set."""
    table = stored(findings, "findings").select("label", *(c.alias(n) for n, c in features(F.col("text"), F.col("before"), F.col("after")).items()))
    names = [c for c in table.columns if c != "label"]
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(table).select("features", "label")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=11, featureSubsetStrategy="sqrt")
    return forest.fit(vectors).toDebugString


def forest_score(trees: str, found: Column, names: list[str]) -> Column:
    """Share of the trees that call the finding ``found`` (a struct of features) a secret."""
    lines = iter([line.strip() for line in trees.splitlines() if re.match(r"\s+(If|Else|Predict)", line)])

    def grow() -> Column:
        line = next(lines)
        if line.startswith("Predict"):
            return F.lit(float(line.split(":")[1]))
        at, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = grow()
        next(lines)
        return F.when(found[names[int(at)]] <= float(bound), low).otherwise(grow())

    votes = [grow() for _ in range(trees.count("Tree "))]
    return sum(votes[1:], votes[0]) / len(votes)


def _judged(text: Column, trees: str) -> tuple[Column, Column]:
    """Pieces of ``text`` between its candidates, and the candidates: ``lead`` (the name before
    the value, if it belongs to the match), ``text`` (the value), ``tail`` (marks after it) and
    ``score``."""
    pieces = F.split(text, CANDIDATE, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), lambda m: F.struct(F.regexp_extract(m, LEAD, 0).alias("lead"), m.alias("match")))
    found = F.transform(found, lambda m: F.struct(m["lead"].alias("lead"), F.substr(m["match"], F.length(m["lead"]) + 1).alias("all")))
    bare = lambda m: (m["lead"] != "") & ~m["lead"].rlike("""["']$""")
    found = F.transform(found, lambda m: F.struct(m["lead"].alias("lead"), m["all"].alias("all"), F.when(bare(m), F.rtrim(m["all"], F.lit(MARKS))).otherwise(m["all"]).alias("text")))
    found = F.transform(found, lambda m: F.struct(m["lead"].alias("lead"), m["text"].alias("text"), F.substr(m["all"], F.length(m["text"]) + 1).alias("tail")))
    # The pieces are bound to a variable: named inside the inner function, they would be split again
    # for every candidate.
    describe = lambda parts: F.transform(
        found,
        lambda c, i: F.struct(
            c["lead"].alias("lead"),
            c["text"].alias("text"),
            c["tail"].alias("tail"),
            *(v.alias(n) for n, v in features(c["text"], F.right(F.concat(F.get(parts, i), c["lead"]), F.lit(BEFORE)), F.left(F.concat(c["tail"], F.get(parts, i + 1)), F.lit(AFTER))).items()),
        ),
    )
    described = F.get(F.transform(F.array(pieces), describe), F.lit(0))
    names = list(features(F.lit(""), F.lit(""), F.lit("")))
    score = lambda f: F.when(F.length(f["text"]) < 6, 0.0).otherwise(forest_score(trees, f, names))
    return pieces, F.transform(described, lambda f: F.struct(f["lead"].alias("lead"), f["text"].alias("text"), f["tail"].alias("tail"), score(f).alias("score")))


def find_secrets(docs: DataFrame, trees: str) -> DataFrame:
    """Judge every candidate of every text: ``doc_id, finding`` (number within the text, from 0),
    ``length, sha256, score, is_secret``. The strings themselves are not returned.

    Null and empty texts, and texts without a candidate, give no rows. A string that occurs
    repeatedly is a finding each time.
    """
    _, judged = _judged(F.col("text"), trees)
    some = docs.select("doc_id", "text").where(F.col("text").rlike(CANDIDATE))
    rows = some.select("doc_id", F.posexplode(judged).alias("finding", "f"))
    return rows.select(
        "doc_id",
        "finding",
        F.length("f.text").alias("length"),
        F.sha2("f.text", 256).alias("sha256"),
        "f.score",
        (F.col("f.score") >= THRESHOLD).alias("is_secret"),
    )


def redact_secrets(docs: DataFrame, trees: str) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``REDACTED``. All rows stay; ``n_chars``,
    if there is such a column, follows the text; other columns pass unchanged."""
    pieces, judged = _judged(F.col("text"), trees)
    shown = F.transform(judged, lambda f: F.concat(f["lead"], F.when(f["score"] >= THRESHOLD, REDACTED).otherwise(f["text"]), f["tail"]))
    clean = F.array_join(F.flatten(F.zip_with(pieces, shown, lambda p, s: F.array(p, F.coalesce(s, F.lit(""))))), "")
    out = docs.withColumn("text", F.when(F.col("text").rlike(CANDIDATE), clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return out
