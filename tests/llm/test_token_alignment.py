"""Token alignment against a plain version that encodes whole texts, made up here."""

import hashlib
import os
import random
from collections import Counter

import pytest

from mercado.llm.token_alignment import Aligner, _byte_letters, align_documents

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = ["", None, " ", "  ", " a", "a ", "a  b   c", "tab\tand\r\nline", "a▁b", "<s> </s> <|endoftext|> <unk>", "\0x", "été ☃ 漢字　漢",
       "    x", "don't  WON'T 12345", "x" * 300, "漢" * 200, "\ufeffx \U0010ffff"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = ["".join(rng.choices("etaoin shrdlu,.\n", k=rng.randint(1, 9))) for _ in range(80)]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(30)]
    return made + made[:7] * 3 + ODD + ["word next " * 150_000]


def _plain(text):
    """Groups of ids between common ends, found on the tokens of the whole text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    if not hasattr(_plain, "models"):
        a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
        a.encode_special_tokens = True
        _plain.models = a, b
    a, b = _plain.models
    letters = _byte_letters()
    if not text:
        return []
    tokens = {"a": [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
              "b": [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
                     b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]}
    if any(b"".join(p for _, p in side) != (" " + text).encode() for side in tokens.values()):
        return []
    at = {}
    for name, side in tokens.items():
        end = 0
        for i, part in side:
            end += len(part)
            at.setdefault(end, {})[name] = i
    groups, group = [], ([], [])
    for end in sorted(at):
        for side, name in enumerate("ab"):
            group[side].extend([at[end][name]] if name in at[end] else [])
        if len(at[end]) == 2:
            groups.append(group)
            group = ([], [])
    return groups


def test_alignment_matches_whole_texts(spark, texts):
    rows = [(i, t, "x", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_id string, copies int").repartition(3)
    groups = [_plain(t) for t in texts]
    counts = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    found = {r.doc_id: tuple(r)[1:] for r in align_documents(docs, *FILES).collect()}
    assert len(found) == len(texts)
    for i, g in enumerate(groups):
        linked = [(a[-1], b[-1]) for a, b in g]
        text = ";".join("|".join(",".join(map(str, side)) for side in pair) for pair in g)
        assert found[i] == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g),
                            sum(counts[p] == best[p[1]] for p in linked), sum(counts[p] for p in linked),
                            hashlib.sha256(text.encode()).hexdigest() if g else ""), texts[i]


def test_long_texts_are_aligned_in_parts(texts):
    aligner = Aligner(*FILES)
    for text in texts[:-1]:
        whole, parted = aligner.align(text or ""), aligner.align(text or "", size=3)
        assert whole[:3] == parted[:3] and whole.links.tolist() == parted.links.tolist()


def test_no_documents(spark):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []
