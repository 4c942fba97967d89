"""Each corpus operator against a brute-force version, on small texts made up here."""

import os
import random
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from mercado.llm import (
    decontaminate,
    fm_index,
    language,
    order_minhash,
    packing,
    secrets,
    sharding,
    simhash,
    suffix_levels,
)
from mercado.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LANGS = {"xx": "ka mo ti", "yy": "zul wep qor"}


@pytest.fixture(scope="module")
def docs(spark):
    """Invented prose with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = {lang: ["".join(rng.choices(parts.split(), k=rng.randint(1, 3))) for _ in range(150)]
             for lang, parts in LANGS.items()}
    rows = []
    for i in range(60):
        lang = rows[-1 - (i + 1) % 2][2] if i % 5 == 4 else rng.choice(sorted(LANGS))
        text = " ".join(rng.choices(words[lang], k=rng.randint(20, 250)))
        if i % 5 == 4:
            text = rows[-1][1] if i % 2 else rows[-2][1][:900] + " " + text
        rows.append((i * 3, text, lang, "src", len(text)))
    odd = [None, "", " \n", "Été ☃", "one", "a" * 700, "ab " * 300, "no break", rows[0][1]]
    rows += [(1000 + i, text, None, None, None) for i, text in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def _components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    names = list(range(300))
    rng.shuffle(names)
    links = [(names[a], names[b]) for a, b in links]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = _components(range(300), links)
    assert found == {n: expected[n] for pair in links for n in pair if pair[0] != pair[1]}


def test_near_duplicates_match_all_pairs(docs):
    texts = _texts(docs)

    def plain(text):
        words = text.encode().lower().split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = {i: plain(t) for i, t in texts.items()}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == _components(prints, linked)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(_components(prints, linked).values())


def test_fingerprints_agree_with_sparks_hash(spark):
    row = spark.sql("select xxhash64('a bc d') as h").first()
    assert simhash.simhash(b"A  bc\td", 3) == row.h % (1 << 64)


def test_edit_fingerprints(docs):
    texts = _texts(docs)
    found = {r.doc_id: r for r in order_minhash.edit_sensitivity(docs).collect()}
    ids = sorted(texts, reverse=True)
    for i, following in zip(ids, ids[1:] + ids[:1], strict=True):
        cut = len(texts[i]) // 3
        assert found[i].edited == texts[i][:len(texts[i]) - cut] + texts[following][:cut]
    by_text = defaultdict(set)
    for i, text in texts.items():
        by_text[text].add(tuple(found[i].fingerprint))
    assert all(len(prints) == 1 for prints in by_text.values())
    long = [found[i] for i in texts if len(texts[i].split()) > 100 and i < 1000]
    assert sum(r.near_edited for r in long) > 2 * sum(r.near_next for r in long)


def test_order_changes_a_fingerprint(spark):
    words = [f"w{i}" for i in range(200)]
    rows = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(words[100:] + words[:100]))], "i int, text string")
    a, b = (set(enumerate(r.f)) for r in order_minhash.fingerprints(rows, "text", "f").sort("i").collect())
    assert 10 < len(a & b) < 50


def _gone(flags, starts, length):
    for s in starts:
        flags[s:s + length] = [True] * length
    return flags


@pytest.mark.parametrize("shard_bytes", [1 << 22, 300])  # 300: too few for most anchors
def test_repeated_passages_are_removed(docs, shard_bytes):
    first, found = {}, {r.doc_id: r for r in fm_index.drop_repeated_passages(docs, 20, shard_bytes).collect()}
    for i, text in sorted(_texts(docs).items()):
        words = text.encode().split()
        starts = [k for k in range(len(words) - 19) if first.setdefault(tuple(words[k:k + 20]), i) < i]
        gone = _gone([False] * len(words), starts, 20)
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert (found[i].n_words, found[i].n_removed, bytes(found[i].kept)) == (len(words), sum(gone), kept)
    assert sum(r.n_removed for r in found.values()) > 100


@pytest.mark.parametrize("shard_bytes", [1 << 22, 150])  # 150: too few for most anchors
def test_repeated_strings_are_removed(docs, shard_bytes):
    texts = {i: t.encode() for i, t in _texts(docs).items()}
    seen = Counter(t[k:k + 64] for t in texts.values() for k in range(len(t) - 63))
    found = {r.doc_id: r for r in suffix_levels.drop_repeated_strings(docs, 64, shard_bytes).collect()}
    for i, text in texts.items():
        gone = _gone([False] * len(text), [k for k in range(len(text) - 63) if seen[text[k:k + 64]] > 1], 64)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        assert (found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == (sum(gone), spans, kept)


def test_languages_are_told_apart(docs):
    learned = language.learn_profiles(docs.where("doc_id % 2 = 0"))
    found = docs.select("doc_id", "lang", "text", language.identify(F.col("text"), learned).alias("f")).collect()
    assert all(r.f.lang_pred == r.lang and 0 < r.f.score <= 1 for r in found if r.lang)
    assert {r.doc_id for r in found if r.f.lang_pred == "und"} == {1000, 1001, 1002}
    nothing = docs.select(language.identify(F.col("text"), {}).alias("f")).distinct().collect()
    assert [tuple(r.f) for r in nothing] == [("und", 0.0)]


@pytest.mark.parametrize("label", [None, "und"])
def test_a_corpus_without_labels_keeps_its_texts(spark, docs, label):
    unlabelled = docs.withColumn("lang", F.lit(label).cast("string"))
    kept = corpus_pipeline.identify_languages(spark, unlabelled, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(_texts(docs)) - {1000, 1001, 1002}


def test_pieces_and_sequences(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model, pieces = Tokenizer.from_file(path), defaultdict(dict)
    rows = packing.pack(packing.token_pieces(docs, path, 256), 256, group_rows=20).collect()
    for r in rows:
        pieces[r.doc_id][r.piece] = r
    for i, text in _texts(docs).items():
        whole = b"".join(bytes(pieces[i][k].ids) for k in range(len(pieces[i])))
        ids = [*model.encode(text, add_special_tokens=False).ids, 1]
        assert whole == b"".join(x.to_bytes(4, "little") for x in ids)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 256 + 1


def test_benchmark_passages_are_found(spark, docs):
    texts = _texts(docs)
    items = [("b", "Quite new words"), ("a", texts[0][:200].upper()), ("one", "ONE"), ("none", None), ("été", "Été")]
    found = {r.doc_id: r for r in decontaminate.contamination(
        docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    assert found[1004].items == ["one"] and found[1004].n_hit == 1
    assert found[1003].items == ["été"] and found[1008].items == found[0].items == ["a"]
    assert found[0].n_hit >= 10 and found[1000].n_words == 0
    none = decontaminate.contamination(docs, spark.createDataFrame([], "item_id string, text string"))
    assert none.where("n_hit > 0").isEmpty() and none.count() == docs.count()


def test_secrets_are_masked_and_numbers_stay(spark):
    rng = random.Random(1)
    key = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(20)]  # made up, open nothing
    rows = [(i, f'some words token = "{k}" and more 4111111111111{i:03d} here', None, "src", 0) for i, k in enumerate(key)]
    docs = spark.createDataFrame([*rows, (99, None, None, None, None)], SCHEMA)
    masked = {r.doc_id: r for r in secrets.mask_secrets(docs).collect()}
    assert len(masked) == 21 and masked[99].text is None
    assert masked[3].text == 'some words token = "[secret]" and more 4111111111111003 here'
    assert masked[3].n_chars == len(masked[3].text)
    assert secrets.mask_secrets(docs.limit(0)).isEmpty()


def test_assigned_values_of_any_kind_are_masked(spark):
    rng = random.Random(2)
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(20)]  # all values here are made up
    rows = [(i, f'some words token = "{k}" and more 4111111111111{i:03d} here') for i, k in enumerate(keys)]
    cases = {
        'so password = "Tr0ub4dor&3" opens it': 'so password = "[secret]" opens it',
        "{'db_pwd': 'swordfish', 'user': 'swordfish2'}": "{'db_pwd': '[secret]', 'user': 'swordfish2'}",
        'a passphrase: str = "correct horse battery" here': 'a passphrase: str = "[secret]" here',
        "x=1&api_key=q7!z&b=2 a q7": "x=1&api_key=[secret] a q7",
        'password = "a" is a bad one': 'password = "[secret]" is a bad one',
        'password = "" and author: Ann wrote': 'password = "" and author: Ann wrote',
    }
    rows += [(100 + i, text) for i, text in enumerate(cases)]
    harmless = ["the secret: never give up", "token = None", "password = get_password() or", "auth: true"]
    rows += [(200 + i, harmless[i % 4]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.position, r.value) for r in secrets.find_secrets(docs).collect()}
    assert {(100, 3, "Tr0ub4dor&3"), (101, 1, "swordfish"), (102, 4, "correct horse battery"), (200, 2, "never")} <= found
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert [masked[100 + i] for i in range(len(cases))] == list(cases.values())
    assert [masked[200 + i] for i in range(4)] == harmless


def test_shards_are_even_and_gapless(docs):
    shards = defaultdict(list)
    for r in sharding.assign_shards(docs, 4, block_rows=5).collect():
        shards[r.shard].append(r)
    sizes = [sum(r["size"] for r in rows) for rows in shards.values()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 2 * max(r["size"] for s in shards.values() for r in s)
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())


def test_empty_tables_give_empty_results(docs):
    none, path = docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (simhash.near_duplicates(none), order_minhash.edit_sensitivity(none),
                   fm_index.drop_repeated_passages(none), suffix_levels.drop_repeated_strings(none),
                   packing.pack(packing.token_pieces(none, path)), sharding.assign_shards(none, 4),
                   secrets.find_secrets(none)):
        assert result.isEmpty()
