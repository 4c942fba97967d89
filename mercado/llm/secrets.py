"""Secrets in documents: random strings that a trained forest tells from harmless ones.

Candidates are long runs of key characters, all values assigned to names such as
``password``, and what has the form of a secret: passwords in addresses, bearer tokens, web
tokens and private keys. Their length, character transitions, share of dictionary words, path
and neighbouring words decide whether they are reported.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.llm.common import sample_by_hash, stored
from mercado.llm.secret_examples import example_texts

CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}={0,2}"
NEIGHBOURS = 3
TRAINING_ROWS = 100_000
DICTIONARY_WORDS = 1_000
CONTEXT = 400  # characters before a value in which its name is looked for
MASK = "[secret]"
_NUMBERS = ["length", "distinct", "digits", "symbols", "transitions", "case_changes", "dictionary", "assigned",
            "credential", "quoted", "code", "prose"]
_SPACE = r"[\x20\x09-\x0D]+"
_SCHEME = r"(?:bearer|basic)[ \t]++"  # of an authorisation, before its token
_ADDRESS = r"://[^\s:/@]{0,200}+:"  # up to a user's name
_PRIVATE_KEY = (r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:[^-]++|-(?!----))++"
                r"-----END [A-Z ]{0,40}PRIVATE KEY-----")
_WEB_TOKEN = r"(?<![\w-])(?-i:eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]*+"
# A credential's name, a type if one is declared, the operator, the opening quote and a scheme.
_NAMED = (r"(?i)((?:token|secret|passw|passphrase|pwd|api.?key|access.?key|private.?key|credential"
          r"|auth(?!or(?!i[sz])))[\w.-]{0,100}+[\\\"'\[\])]*+(?:[ \t]*+:[ \t]*+[\w.|\[\]]++(?=[ \t]*+=))?+"
          r"[ \t]*+[=:]++>?+[ \t]*+(?:\"{3}|'{3}|[\"'`])?+(?:" + _SCHEME + ")?+)")
ASSIGNED = _NAMED + "(" + _PRIVATE_KEY + (r"|(?<=\")(?:[^\"\\\r\n]|\\.)++(?=\")|(?<=')(?:[^'\\\r\n]|\\.)++(?=')|(?<=`)[^`\r\n]++(?=`)"
                     r"|(?![\"'`])\S*[^\s;,.)\]}\"'`])")
# Secrets by their form. Groups 1 and 3 lead to the values in 2 and 4.
LED = (ASSIGNED + f"|({_ADDRESS}(?=[^\\s/@]++@)|\\b{_SCHEME}(?=[\\w.~+/-]{{16}})|(?={_WEB_TOKEN}|{_PRIVATE_KEY}))"
       + f"({_PRIVATE_KEY}|{_WEB_TOKEN}|(?<=:)[^\\s/@]++(?=@)|[\\w.~+/-]++=*+)")
_CODE = r"^([\w.]+[(\[]|\w+\.[A-Za-z_.]+$|[<{%$]|[*.]+$)"  # calls, attributes, templates and blanked values
_MARK = "\uffff"  # no character, so it can mark a place in a text


def candidates(docs: DataFrame) -> DataFrame:
    """Every run of 16 or more key characters with a digit, value of a credential's name and secret by form.

    Whole texts are read. Assigned values may have any length and characters, and blanks if
    they are quoted. Returns ``doc_id``, ``position`` (in words parted by white space),
    ``value``, ``lead``, ``path`` (the document's ``source``) and the neighbours ``before``
    and ``after``, up to three words each. ``lead`` is the text that assigns a value too plain
    to be known by itself elsewhere, and otherwise empty.
    """
    path = F.coalesce(F.col("source").cast("string") if "source" in docs.columns else F.lit(None), F.lit(""))
    texts = docs.select("doc_id", "text", path.alias("path"), F.split("text", _SPACE).alias("words"))
    runs = (texts.where(F.col("text").rlike(CANDIDATE))
            .select("doc_id", "path", "words", F.posexplode("words").alias("position", "word"))
            .where(F.col("word").rlike(CANDIDATE))
            .select("doc_id", "path", "words", "position", F.lit("").alias("lead"), F.explode(F.array_distinct(
                F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0)))).alias("value")))
    marked = F.regexp_replace(F.translate("text", _MARK, "\ufffe"), LED, f"$1$3{_MARK}$2$4")
    places = F.flatten(F.transform(F.split(marked, _SPACE), lambda word, i: F.array_repeat(
        i, F.regexp_count(word, F.lit(_MARK)))))
    leads, values = (F.zip_with(*[F.regexp_extract_all("text", F.lit(LED), F.lit(g)) for g in (group, group + 2)],
                                lambda a, b: F.concat(a, b)) for group in (1, 2))
    telling = r"(?s)^(?=.*[0-9]).{8,}$"
    led = (texts.where(F.col("text").rlike(LED))
                .select("doc_id", "path", "words", F.arrays_zip(
                    places.alias("position"), leads.alias("lead"), values.alias("value")).alias("found"))
                .select("doc_id", "path", "words", F.explode(F.array_distinct(F.transform("found", lambda x: F.struct(
                    x["position"].alias("position"),
                    F.when(x["value"].rlike(telling), "").otherwise(x["lead"]).alias("lead"),
                    x["value"].alias("value"))))).alias("found"))
                .select("doc_id", "path", "words", "found.*")
                .where(~F.col("value").rlike(f"^{CANDIDATE}$")))  # those are among the runs
    position = F.col("position")
    before = F.slice("words", F.greatest(position - NEIGHBOURS, F.lit(0)) + 1, F.least(position, F.lit(NEIGHBOURS)))
    word, first = F.get("words", position), F.get(F.split("value", _SPACE), F.lit(0))
    joined = F.substring(word, F.lit(1), F.instr(word, first) - 1)  # a name joined to its value
    return runs.unionByName(led).select(
        "doc_id", "position", "value", "lead", "path", F.concat(before, F.array(joined)).alias("before"),
        F.slice("words", position + 2, F.lit(NEIGHBOURS)).alias("after"))


def common_words(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of 3 to 30 letters in all texts."""
    rows = (docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where(F.length("word").between(3, 30))
            .groupBy("word").count().orderBy(F.desc("count"), "word").limit(size))
    return [r.word for r in rows.collect()]


def features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add what the forest looks at: numbers on the value, words of the path and around it."""
    value, size = F.col("value"), F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / size

    parts = F.regexp_extract_all(F.lower(value), F.lit("[a-z]{3,}"), F.lit(0))
    known = F.filter(parts, lambda w: F.array_contains(F.lit(dictionary or [""]), w))
    covered = F.aggregate(known, F.lit(0), lambda n, w: n + F.length(w)) / size
    around = F.transform(F.concat("before", "after"), lambda w: F.lower(F.regexp_replace(w, r"[^A-Za-z=:]", "")))
    named = F.right(F.concat_ws(" ", "before"), F.lit(CONTEXT))
    credential = (named.rlike(f"{_NAMED}$") | named.rlike(f"(?i)\\b{_SCHEME}$")
                  | (named.rlike(f"{_ADDRESS}$") & ~F.contains(value, F.lit("/")))
                  | value.rlike(f"^({_PRIVATE_KEY}|{_WEB_TOKEN})$"))
    return found.select(
        "*", size.cast("double").alias("length"),
        (F.size(F.array_distinct(F.split(value, ""))) / size).alias("distinct"),
        share("[0-9]").alias("digits"), share("[^A-Za-z0-9]").alias("symbols"),
        share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])").alias("transitions"),
        share("[a-z](?=[A-Z])|[A-Z](?=[a-z])").alias("case_changes"),
        covered.alias("dictionary"), named.rlike(r"[=:]\W*$").cast("double").alias("assigned"),
        credential.cast("double").alias("credential"),
        named.rlike("[\"'`]$").cast("double").alias("quoted"),
        value.rlike(_CODE).cast("double").alias("code"), _in_prose().cast("double").alias("prose"),
        F.split(F.lower("path"), r"[^a-z]+").alias("path_words"), around.alias("near_words"))


def _in_prose() -> Column:
    """Whether a value is a bare word that a sentence goes on after, as in "the secret: never give up"."""
    follows = F.coalesce(F.get("after", F.lit(0)), F.lit("")).rlike("^[a-z]+[,.]?$")
    return F.col("value").rlike("^[A-Za-z]+$") & follows & ~F.concat_ws(" ", "before").rlike("[\"'`]$")


def examples(spark: SparkSession, dictionary: list[str]) -> DataFrame:
    """Labelled findings in made-up lines among the given words: ``label`` is 1 for secrets."""
    texts = example_texts(spark, dictionary)
    return candidates(texts).join(texts.select("doc_id", "label"), "doc_id")


def train(rows: DataFrame, most: int = TRAINING_ROWS) -> PipelineModel:
    """Fit the forest to labelled findings with features, at most ``most`` of them.

    Which ones is settled by a hash, not by their order.
    """
    sample = stored(sample_by_hash(rows, most, "doc_id", "position", "value"), "labelled")
    return Pipeline(stages=[
        HashingTF(inputCol="path_words", outputCol="path_terms", numFeatures=32),
        HashingTF(inputCol="near_words", outputCol="near_terms", numFeatures=64),
        VectorAssembler(inputCols=[*_NUMBERS, "path_terms", "near_terms"], outputCol="features"),
        RandomForestClassifier(numTrees=30, maxDepth=8, seed=7)]).fit(sample)


def find_secrets(docs: DataFrame, model_rows: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """All candidates of whole documents with the forest's ``score`` and ``is_secret``.

    The forest learns from made-up :func:`examples`, and from ``model_rows`` if there are any:
    labelled findings with the columns of :func:`candidates` and ``label``. Returns ``doc_id``,
    ``position``, ``value``, ``lead``, ``path``, ``score`` and ``is_secret``. Null texts have no
    candidates.
    """
    found, dictionary = stored(candidates(docs), "candidates"), common_words(docs)
    known = examples(docs.sparkSession, dictionary)
    if model_rows is not None:
        known = known.unionByName(model_rows.select(known.columns))
    scored = train(features(known, dictionary)).transform(features(found, dictionary)).withColumn(
        "score", vector_to_array("probability")[1])
    return scored.select("doc_id", "position", "value", "lead", "path", "score",
                         (F.col("score") > threshold).alias("is_secret"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Replace each secret by ``[secret]`` and keep every document with all its columns.

    A plain value, such as a short word, is replaced only where it is assigned, others in the
    whole text. ``n_chars``, where there is one, is counted anew for changed texts.
    """
    found = (find_secrets(docs).where("is_secret").groupBy("doc_id")
             .agg(F.collect_set(F.struct("lead", "value")).alias("secrets")))
    longest_first = F.array_sort("secrets", lambda a, b: F.length(b["value"]) - F.length(a["value"]))
    masked = F.aggregate(longest_first, F.col("doc.text"), lambda t, s: F.replace(
        t, F.concat(s["lead"], s["value"]), F.concat(s["lead"], F.lit(MASK))))
    # The document's columns stay within one, so that none of them can clash with ours.
    joined = docs.select("doc_id", F.struct(*docs.columns).alias("doc")).join(found, "doc_id", "left").select(
        "doc", F.when(F.col("secrets").isNotNull(), masked).alias("masked"))
    changed = {"text": F.coalesce("masked", "doc.text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.coalesce(F.length("masked").cast(docs.schema["n_chars"].dataType), F.col("doc.n_chars"))
    return joined.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
