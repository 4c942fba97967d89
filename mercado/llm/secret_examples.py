"""Labelled findings to train the secret scan on: strings made up for it, in lines as people write them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Lines with a secret. Names in braces stand for the strings of `_strings`.
SECRET_LINES = [
    'token = "{hex}"', "api_key: {base64}", "export SECRET_KEY={base64}", "x-auth-token: {short}",
    'password = "{short}"', "password = '{word}'", 'passphrase: "{word} {other} {number}"', "'db_pwd': '{word}',",
    'password = "{letter}"', "&api_key={short}&page=2", "password: {short}", "secret={hex}",
    "postgres://app:{short}@db/main", "connect to mysql://{word}:{word}{digits}@10.0.0.7:3306/shop",
    "redis://:{hex}@cache:6379", "ftp://{other}:{word}@files", "amqp://{word}:{base64url}@queue", "Authorization: Bearer {base64url}",
    'curl -H "Authorization: Bearer {hex}"', "sent Bearer {base64url} along", "Authorization: Basic {base64}",
    "{webtoken}", "cookie session={webtoken}; path=/", "{private}", 'private_key = """{private}"""',
]
# Lines with strings that look like one.
HARMLESS_LINES = [
    "commit {hex}", "fixed in {hex} by {word}", "git checkout {hex}", "parent {hex}", "revision {hex}, see there",
    "{hex}", "{uuid}", "request {uuid} took 3 ms", "id: {uuid}", '"uuid": "{uuid}",', "trace={uuid}",
    "sha256:{hex}{digits}", "integrity sha512-{base64}", "md5 = {md5}", "etag: \"{md5}\"", "{word}-{md5}.js",
    "{number}", "card {number}", "order={number}", "src/{word}/{other}_{digits}/index", "{word}_{other}_{word}_{digits}",
    "https://{word}.org/{other}/{word}-{other}-{digits}", "http://localhost:8080/{word}/{other}/{digits}",
    "token = None", "password = get_{word}()", "auth: true", "the secret: {word} {other} up", "password: {word} is needed",
    "token = {{ {word} }}", "password = os.environ['{word}']", "secret = config.{word}", "api_key = <{word}>",
    "password = changeme", "api_key = your_{word}_placeholder_{digits}", "token: str = ''", "password = ********",
]
SECRET_PATHS = ["", "config/settings.env", "deploy/values.yaml", "src/client.py"]
HARMLESS_PATHS = ["", "docs/changes.md", "package-lock.json", "src/client.py"]


def _strings(seed: Column, word: Column, other: Column) -> dict[str, Column]:
    """Random strings of each kind, settled by ``seed``."""
    base64 = F.base64(F.unhex(F.sha2(seed, 256)))
    url = F.translate(base64, "+/=", "-_")
    digits = F.substring(F.abs(F.xxhash64(seed)).cast("string"), 1, 3)
    end = " PRIVATE KEY-----"
    return {
        "hex": F.sha1(seed), "md5": F.md5(seed), "base64": base64, "base64url": url, "digits": digits,
        "short": F.concat(F.substring(url, 1, 6), F.lit("!"), digits), "letter": F.substring(url, 1, 1),
        "uuid": F.regexp_replace(F.md5(seed), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
        "number": F.rpad(F.abs(F.xxhash64(seed)).cast("string"), 16, "7"), "word": word, "other": other,
        "webtoken": F.concat(F.lit("eyJ"), F.substring(url, 1, 17), F.lit(".eyJ"), url, F.lit("."), F.reverse(url)),
        "private": F.concat(F.lit("-----BEGIN RSA" + end + "\n"), base64, F.lit("\n"), F.reverse(base64),
                            F.lit("\n-----END RSA" + end)),
    }


def example_texts(spark: SparkSession, words: list[str], each: int = 40) -> DataFrame:
    """Each line ``each`` times, with other strings and between other ``words``.

    Returns ``doc_id``, ``source``, ``text`` and ``label``: 1 for lines with a secret.
    """
    def pick(choices: list[str], key: int) -> Column:
        return F.get(F.lit(choices), F.pmod(F.xxhash64("id", F.lit(key)), F.lit(len(choices))).cast("int"))

    lines = SECRET_LINES + HARMLESS_LINES
    secret = F.col("id") % len(lines) < len(SECRET_LINES)
    text = F.get(F.lit(lines), (F.col("id") % len(lines)).cast("int"))
    words = words or ["word"]
    for name, string in _strings(F.concat(F.lit("example "), F.col("id")), pick(words, 1), pick(words, 2)).items():
        text = F.replace(text, F.lit("{" + name + "}"), string)
    around = [pick(words, key) for key in range(3, 9)]
    return spark.range(each * len(lines)).select(
        F.col("id").alias("doc_id"), F.when(secret, pick(SECRET_PATHS, 9)).otherwise(pick(HARMLESS_PATHS, 9)).alias("source"),
        F.concat_ws(" ", *around[:3], text, *around[3:]).alias("text"), secret.cast("double").alias("label"))
