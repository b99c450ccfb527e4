"""Corpus operators on small made-up rows, against plain Python versions."""

import base64
import collections
import gzip
import hashlib
import io
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from khohang.llm import byte_bpe, exact_duplicates, hidden_markov, near_duplicates, packing, personal_data, quality_classifier, token_counts, web_archives
from khohang.llm.components import connected_components
from khohang.llm.queries import KEY_SETTING
from khohang.llm.words import shingle_set, words_of
from khohang.session import ensure_checkpoint_dir

SCHEMA = "doc_id long, text string, lang string, id string, component string"
BASE = " ".join(f"word{i}" for i in range(120))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up texts: null, empty, blank, short, repeated rows, a long one, and columns with clashing names."""
    ensure_checkpoint_dir(spark)
    texts = [None, "", " \t\n", "one", "One", "two words", BASE, BASE.upper(), BASE + " more", BASE.replace("word60", "x"), "ñandú été ß " * 3000, "the end", "the end"]
    rows = [(i, t, "en" if i % 2 else None, "a", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    ensure_checkpoint_dir(spark)
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_components_of_a_chain_and_a_star(spark, empty):
    edges = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 21)} | {i: 100 for i in range(100, 130)}


def test_near_duplicates_equal_a_comparison_of_all_pairs(odd, empty):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(odd, words=3, percent=85).collect()}
    rows = {r.doc_id: r.text for r in odd.collect()}
    words = words_of([(t or "").encode() for t in rows.values()])
    sets = {i: set(shingle_set(words.hashes[words.begin[k] : words.begin[k + 1]], 3).tolist()) for k, i in enumerate(rows)}
    least = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    assert {i: r.component_id for i, r in found.items()} == least
    assert all(r.n_shingles == len(sets[i]) and r.kept == (least[i] == i) for i, r in found.items())
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_exact_duplicates_keep_the_largest_id(odd, empty):
    found = exact_duplicates.exact_duplicates(odd).collect()
    groups = collections.defaultdict(list)
    for r in odd.collect():
        groups[(r.text or "").encode().lower()].append(r.doc_id)
    expected = sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(t).hexdigest()) for t, ids in groups.items() for i in ids)
    assert sorted(map(tuple, found)) == expected
    assert exact_duplicates.exact_duplicates(empty).count() == 0


def test_quotient_filters_merge_without_loss():
    draw = np.random.default_rng(1)
    values = draw.integers(0, 1 << 40, 3000, dtype=np.uint64) // 7 * 7 % np.uint64(1 << 40)
    values = np.concatenate([values, values[:500]])
    parts = [exact_duplicates.QuotientFilter.of(p, np.ones(len(p), np.int64), 256) for p in np.array_split(values, 5)]
    packed = [exact_duplicates.QuotientFilter.unpacked(*p.packed(), 256) for p in parts]
    whole = exact_duplicates.QuotientFilter.merged(packed)
    assert dict(zip(whole.fingerprints().tolist(), whole.counts.tolist(), strict=True)) == collections.Counter(values.tolist())


def test_byte_pairs_agree_with_the_library_and_decode(odd, empty):
    import tiktoken

    path = _tokenizer("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    for r in byte_bpe.decode_tokens(byte_bpe.encode_texts(odd, path), path).collect():
        assert r.tokens == library.encode_ordinary(texts[r.doc_id]) and bytes(r.content) == texts[r.doc_id].encode()
    assert byte_bpe.encode_texts(empty, path).count() == 0
    table = byte_bpe.Prefixes(byte_bpe.encoder(path).vocabulary, b"internationalisation")
    table.replace(5, 13, b"mittent")
    table.append(b"ally")
    assert table.tokens() == library._encode_single_piece("intermittentisationally")


def test_token_counts_use_the_cache(spark, odd, empty, tmp_path):
    from tokenizers import Tokenizer

    path, cache = _tokenizer("word_bpe_49k.json"), str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    for _ in range(2):
        for r, t in zip(sorted(token_counts.token_counts(odd, path, cache).collect()), sorted((r.doc_id, r.text or "") for r in odd.collect()), strict=True):
            assert (r.doc_id, r.n_bytes, r.n_tokens) == (t[0], len(t[1].encode()), len(library.encode(t[1], add_special_tokens=False).ids))
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count()
    assert token_counts.token_counts(empty, path, cache).count() == 0


def test_packing_fills_sequences_without_gaps(odd, empty):
    rows = packing.pack_documents(odd, _tokenizer("word_bpe_49k.json"), capacity=64).collect()
    places = collections.defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64
    assert {r.doc_id for r in rows} == set(range(13))
    assert packing.pack_documents(empty, _tokenizer("word_bpe_49k.json")).count() == 0


def test_packing_is_close_to_the_lower_bound():
    lengths = np.minimum(np.random.default_rng(3).lognormal(6, 1, 20000).astype(int) + 1, 4096)
    sequence, _ = packing.pack_lengths(lengths, 4096)
    assert np.bincount(sequence, lengths).max() <= 4096
    assert sequence.max() + 1 <= 1.02 * lengths.sum() / 4096 + 1


def test_archives_read_back_and_reject_damage(spark, tmp_path):
    ensure_checkpoint_dir(spark)
    pages = [(1, "http://a.example/ x", "<p>é</p>"), (2, None, None), (3, "b", "<p>é</p>"), (4, "c", ""), (5, "d", "\r\n\r\n" * 9)]
    written = web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path)).checkpoint()
    found = {r.page_id: r for r in web_archives.read_archives(spark, written, str(tmp_path)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("revisit", 2), 5: ("response", None)}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert found[page].payload_digest == web_archives.payload_digest(payload) and found[page].payload_bytes == len(payload)
    record = web_archives.record_bytes(1, "u", b"abc", web_archives.payload_digest(b"other"), 1, "2024-01-02T03:04:05Z")
    with pytest.raises(ValueError, match="digest"):
        list(web_archives.read_records(io.BytesIO(record)))
    with pytest.raises((ValueError, zlib.error)):
        list(web_archives.read_records(io.BytesIO(record[:-9])))


def test_archives_of_other_writers(spark, tmp_path):
    """A hand-made archive with other header forms, record types and digests."""
    reply = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nhello"
    records = [
        (["WARC-Type: warcinfo", "WARC-Record-ID: <urn:uuid:1>", "Content-Type: application/warc-fields"], b"software: x\r\n\r\n"),
        (["warc-type:response", "WARC-Record-ID: <urn:uuid:2>", "WARC-Target-URI: http://a.example/", "Content-Type: application/http; msgtype=response", "WARC-Payload-Digest: sha256:00"], reply),
        (["WARC-Type: revisit", "WARC-Record-ID: <urn:uuid:3>", "WARC-Refers-To: <urn:uuid:2>"], b""),
    ]
    packed = [gzip.compress("\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") for lines, block in records]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(packed))
    paths = spark.createDataFrame([(str(tmp_path / "other.warc.gz"),)], "path string")
    found = [(r.record_type, r.record_id[-2], r.page_id, r.payload_bytes, bytes(r.payload)) for r in web_archives.read_archives(spark, paths, str(tmp_path)).collect()]
    assert found == [("warcinfo", "1", None, 15, b"software: x\r\n\r\n"), ("response", "2", None, 5, b"hello"), ("revisit", "3", None, None, b"")]


def test_pseudonyms_keep_format_and_links(spark):
    # Personal data and secrets below are made up for this test.
    texts = ["Call +1 (988) 555-2485, 4337166598464399 or a.b@mail.example.com on 2024-02-29.", "4337-1665-9846-4399 from 42.144.35.254", "password=3da3a2ce706927ddf6", "4337166598464398 on 2024-02-30, version 2.0.", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    new = [r.text for r in personal_data.with_pseudonyms(rows, "key").orderBy("doc_id").collect()]
    assert new[3:] == texts[3:]
    assert not any(x in " ".join(new[:3]) for x in ("555-2485", "4337166598464399", "4337-1665", "a.b@", "2024-02-29", "42.144.35.254", "3da3a2ce"))
    card = new[0].split(", ")[1].split()[0]
    assert len(card) == 16 and card == new[1].split()[0].replace("-", "")
    assert (sum(int(d) for d in card[1::2]) + sum(sum(divmod(2 * int(d), 10)) for d in card[0::2])) % 10 == 0


def _pseudonyms(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r.text for r in personal_data.with_pseudonyms(rows, "key").orderBy("doc_id").collect()]


def test_grouped_cards_keep_their_link_and_amounts_stay(spark):
    # Card and phone numbers below are made up for this test.
    cards = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111", "378282246310005", "3782 822463 10005"]
    new = _pseudonyms(spark, cards)
    assert all(a != b and len(a) == len(b) for a, b in zip(cards, new, strict=True))
    assert len({n.replace(" ", "").replace("-", "") for n in new}) == 2
    plain = ["12.500.000 people", "2019 2020 2021", "2019-2020-2021", "1 012 345 678", "12 500 000", "4111 1111 1111 1112", "2019 2020 2021 2022 2023 2024"]
    assert _pseudonyms(spark, plain) == plain
    phones = ["+1 (988) 555-2485", "(988) 555-2485", "988-555-2485", "988 555 2485", "+44 20 7946 0958", "030 1234 5678", "0912 345 678"]
    assert not set(phones) & set(_pseudonyms(spark, phones))


def test_numbers_beside_a_card_do_not_hide_it(spark):
    # Card and phone numbers below are made up for this test.
    for card in ("4111111111111111", "4111 1111 1111 1111"):
        new = _pseudonyms(spark, [card])[0]
        forms = ["{} 123", "{} 12/25", "{} 2025", "12 {}", "2024 {}", "4822 {}", "0800 {}", "{}-123", "12-{}", "7 {} 9", "{} {}"]
        assert _pseudonyms(spark, [f.replace("{}", card) for f in forms]) == [f.replace("{}", new) for f in forms]
        both = _pseudonyms(spark, [f"{card} 988 555 2485", f"+1 988 555 2485 {card}"])
        assert all(new in b and "555 2485" not in b for b in both)


def test_dates_are_permuted_one_to_one_in_their_form(spark):
    days = spark.sql("SELECT explode(sequence(DATE'1900-01-01', DATE'2099-12-31')) AS day")
    new = personal_data.with_pseudonyms(days.select(F.date_format("day", "yyyy-MM-dd").alias("text")), "key")
    assert new.distinct().count() == new.where("CAST(text AS DATE) BETWEEN '1900-01-01' AND '2099-12-31'").count() == 73049
    iso, month_first, day_first, impossible = _pseudonyms(spark, ["2020-12-25", "12/25/2020", "25/12/2020", "13/25/2020"])
    year, month, day = iso.split("-")
    assert (month_first, day_first, impossible) == (f"{month}/{day}/{year}", f"{day}/{month}/{year}", "13/25/2020")


def test_plans_do_not_show_the_key(spark):
    rows = spark.createDataFrame([("2020-12-25",)], "text string")
    plan = personal_data.with_pseudonyms(rows, "made-up-key")._jdf.queryExecution()
    assert "scalar-subquery" in plan.toString() and "made-up-key" not in plan.toString()
    # Settings with this word in their name are blanked in event logs.
    assert "secret" in KEY_SETTING


def test_forward_recursion_equals_the_sum_over_all_paths():
    draw = np.random.default_rng(5)
    k = hidden_markov.STATES
    chain = hidden_markov.Chain(draw.dirichlet(np.ones(k)), draw.dirichlet(np.ones(k), k), draw.random((hidden_markov.SYMBOLS + 1, k)))
    symbols = np.array([3, 9, 4096, 7], dtype=np.int16)
    total = sum(chain.start[a] * chain.emits[3, a] * chain.moves[a, b] * chain.emits[9, b] * chain.moves[b, c] * chain.emits[4096, c] for a in range(k) for b in range(k) for c in range(k))
    found = hidden_markov.log_likelihoods(chain, symbols, np.array([0, 3, 4]))
    assert np.allclose(found, np.log10([total, chain.start @ chain.emits[7]]))


def test_language_model_learns_and_counts(spark, odd, empty):
    found = {r.doc_id: r for r in hidden_markov.text_scores(odd, F.col("doc_id") != 8, rounds=2).collect()}
    assert found[0].n_tokens == 1 and found[8].n_tokens == 122 and found[8].n_known == 121
    assert all(r.score < 0 and np.isfinite(r.score) for r in found.values())
    assert hidden_markov.text_scores(empty, F.lit(True), rounds=1).count() == 0


def test_classifier_separates_held_out_texts(spark):
    draw = np.random.default_rng(2)
    good = [" ".join(draw.choice(["tree", "river", "stone", "cloud"], 30)) for _ in range(60)]
    bad = [" ".join(draw.choice(["t##", "r**", "s$$", "c%%"], 30)) for _ in range(60)]
    rows = [(i, t, int(i < 60)) for i, t in enumerate(good + bad)] + [(500, None, None), (501, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    model = quality_classifier.fit(docs, docs.where("doc_id % 3 <> 0").select("doc_id", "good"))
    scores = {r.doc_id: r.score for r in quality_classifier.quality_scores(docs, model).collect()}
    assert min(scores[i] for i in range(0, 60, 3)) > max(scores[i] for i in range(60, 120, 3))
    assert all(0 <= s <= 1 for s in scores.values())
