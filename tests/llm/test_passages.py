"""Infilling, token alignment and repeated passages on small made-up texts, against plain versions."""

import collections
import hashlib
import os
import re

import numpy as np
import pytest
import sentencepiece
import tiktoken

from khohang.llm import infilling, repeated_passages, token_alignment
from khohang.session import ensure_checkpoint_dir

SCHEMA = "doc_id long, text string, id string, n int, k1 string, form string"
SHARED = "The licence lets everyone copy and change this work, as long as the copies name its authors and keep these terms. " * 3


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up texts: null, empty, blank, markers, special tokens, copies, a long word, and columns with clashing names."""
    ensure_checkpoint_dir(spark)
    unique = " ".join(f"w{i * i}" for i in range(400))
    texts = [
        None, "", " ", "\t\n  ", "a", "<P>marked", "a <|endoftext|> b <s>", "Größe ▁ x", "nul\x00 \r\n end ", "é" * 9000, "x" * 30000,
        unique, SHARED, SHARED, "before " + SHARED + "after", "other " + SHARED[3:] + "　end", SHARED[:199], "ab" * 300, unique[:210], unique[:-300] + " new end",
    ]
    rows = [(i, t, "a", 1, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id  here", "a", 1, None, None), (None, None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    ensure_checkpoint_dir(spark)
    return spark.createDataFrame([], SCHEMA)


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _rearranged(doc_id, text):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    n, digest = len(units), _digest(f"42:{doc_id}")
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, "spm" if spm else "psm", len(prefix), len(middle), output


def test_infilling_equals_a_plain_version_and_is_undone(odd, empty):
    digested = infilling.with_output_digest(infilling.infilled_pieces(odd.unionByName(odd)))
    found = infilling.restored(digested).drop("home", "row").collect()
    expected = []
    for r in odd.collect():
        *facts, output = _rearranged(r.doc_id, r.text or "")
        expected += [(r.doc_id, *facts, _digest(output), _digest(r.text or ""))] * 2
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infilling.restored(infilling.with_output_digest(infilling.infilled_pieces(empty))).count() == 0


def test_infilled_pieces_are_short_and_in_order(odd):
    texts = collections.defaultdict(bytes)
    for r in infilling.infilled_pieces(odd.where("doc_id is not null")).collect():
        r.piece.decode()
        assert len(r.piece) <= infilling.PIECE + 3
        texts[r.id] += bytes(r.piece)
    assert {i: t.decode() for i, t in texts.items()} == {r.doc_id: _rearranged(r.doc_id, r.text or "")[-1] for r in odd.collect() if r.doc_id is not None}


def _linked(text):
    """Tokens with their ends, groups and links, worked out token by token."""
    known = token_alignment.vocabularies(_file("byte_bpe_50k.tiktoken"), _file("piece_bpe_32k.model"))
    second = sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    first: tiktoken.Encoding = known.first
    a = [(i, first.decode_single_token_bytes(i)) for i in first.encode_ordinary(" " + text)]
    b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
    if not text or b"".join(t for _, t in b) != (" " + text).encode():
        return 0, 0, [], ""
    spans = []
    for tokens in (a, b):
        ends = np.cumsum([len(t) for _, t in tokens]).tolist()
        spans.append([(i, e - len(t), e) for (i, t), e in zip(tokens, ends, strict=True)])
    links = [(i, j) for i, s, e in spans[0] for j, s2, e2 in spans[1] if s < e2 and s2 < e]
    groups, begin = [], 0
    for end in sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if begin <= s and e <= end) for side in spans))
        begin = end
    return len(a), len(b), links, ";".join(groups)


@pytest.mark.parametrize("block", [token_alignment.BLOCK_PAIRS, 30])
def test_alignment_equals_a_comparison_of_all_tokens(odd, empty, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", block)
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    paths = _file("byte_bpe_50k.tiktoken"), _file("piece_bpe_32k.model")
    short = odd.where("text is null or length(text) < 3000")
    found = token_alignment.aligned_texts(short, *paths).collect()
    each = [(r.doc_id, *_linked(r.text or "")) for r in short.collect()]
    count = collections.Counter(pair for *_, links, _ in each for pair in set(links))
    best = {a: max(n for (b, _), n in count.items() if a == b) for a, _ in count}
    expected = [(i, n_a, n_b, groups.count("|"), len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links), groups) for i, n_a, n_b, links, groups in each]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert token_alignment.aligned_texts(empty, *paths).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 48, 5000, dtype=np.uint64))
    place = token_alignment.PerfectHash.unpacked(*token_alignment.PerfectHash.of(keys).packed())
    assert sorted(place(keys).tolist()) == list(range(len(keys)))
    assert len(token_alignment.PerfectHash.unpacked(*token_alignment.PerfectHash.of(keys[:0]).packed())(keys)) == len(keys)


@pytest.mark.parametrize("crowded", [repeated_passages.CROWDED, 2])
def test_repeated_passages_equal_a_count_of_all_windows(odd, empty, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    rows = [(r.doc_id, (r.text or "").encode()) for r in odd.collect()]
    count = collections.Counter(t[k : k + 200] for _, t in rows for k in range(len(t) - 199))
    expected = []
    for i, t in rows:
        covered = bytearray(len(t))
        for k in range(len(t) - 199):
            if count[t[k : k + 200]] > 1:
                covered[k : k + 200] = b"\1" * 200
        spans = [m.span() for m in re.finditer(b"\1+", covered)]
        expected.append((i, len(t), spans, bytes(c for c, gone in zip(t, covered, strict=True) if not gone)))
    found = [(r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.rest)) for r in repeated_passages.repeated_passages(odd).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, expected))
    assert repeated_passages.repeated_passages(empty).count() == 0


def test_nearest_smaller_values():
    values = np.random.default_rng(4).permutation(300)
    before, after = repeated_passages.nearest_smaller(values)
    for k, v in enumerate(values):
        assert before[k] == max((j for j in range(k) if values[j] < v), default=-1)
        assert after[k] == min((j for j in range(k + 1, 300) if values[j] < v), default=300)
