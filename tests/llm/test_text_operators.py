"""Each text operator against a plain brute-force version, on small made-up documents."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from seisflow.llm import archive, common, lines, mixing, neardup, packing, perplexity, repeats, tokens, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, text_hash string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages and lines, empty and odd ones."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(2, 8))) for _ in range(400)]

    def text(n):
        return " ".join(draw.choices(vocabulary, k=n))

    passage, long = text(90), text(300)
    near = long.split()
    near[100] = "changed"
    texts = [None, "", " \n ", "x", long, long, " ".join(near), text(60) + passage + text(50), passage,
             text(20) + passage, "a shared line here\n" + text(5), "own\n  A Shared Line Here \nrest",
             "ab" * 900, text(2500), "👍🏽 <|endoftext|> mark", "a shared line here\na shared line here"]
    return [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ids(spark, rows):
    tokenizer = tokens.shared_tokenizer(spark).value[0]
    return {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in rows}


def test_pieces_have_the_ids_of_whole_texts(spark):
    # Made-up mixtures of spaces, marks and letters, where cuts could go wrong.
    draw = random.Random(3)
    parts = ["a", "b", " ", "  ", "\n", "\t", "\xa0", "\x85", "\x1c", "é", "中", "\u0120", "'s", "1", ".",
             "<|endoftext|>", "\u3000", "\u200b"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(3000)]
    untouched = tokens.shared_tokenizer(spark).value[0]
    encoder = tokens.TextEncoder(tokens.shared_tokenizer(spark).value[0], {})
    want = [e.ids for e in untouched.encode_batch(texts, add_special_tokens=False)]
    assert untouched.token_to_id("<|endoftext|>") in want[[("<|endoftext|>" in t) for t in texts].index(True)]
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want


def test_token_files_give_back_all_ids(docs, ids, tmp_path):
    archive.write_token_files(docs, str(tmp_path / "files"))
    start = 0
    for r in sorted(archive.read_token_files(docs.sparkSession, str(tmp_path / "files")).collect()):
        assert (r.start, list(np.frombuffer(r.ids, "<u4"))) == (start, ids[r.doc_id] + [0])
        start += len(r.ids) // 4


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 300_000])
def test_coded_segments_round_trip(n):
    some = (np.random.default_rng(n).pareto(1, n) % 60_000).astype("<u4")
    assert np.array_equal(archive.decode_segment(**archive.encode_segment(some)), some)


def test_a_damaged_block_is_noticed():
    coded = archive.encode_segment(np.arange(5000, dtype="<u4"))
    coded["blocks"][0]["ids_crc32"] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        archive.decode_segment(**coded)


def test_packing_uses_every_id_once(docs, ids):
    pieces, filled = packing.pack_documents(docs, size=256).collect(), {}
    for p in pieces:
        own = (ids[p.doc_id] + [2])[p.start:p.start + p.length]
        assert len(own) == p.length and zlib.crc32(np.array(own, "<u4").tobytes()) == p.ids_crc32
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    total = sum(len(i) + 1 for i in ids.values())
    assert sum(p.length for p in pieces) == total
    for own in filled.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256
    assert len(filled) <= -(-total // 256) + 2


def test_shared_lines_stay_in_the_first_document(docs, rows):
    def key(line):
        return re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    holders = {}
    for r in rows:
        for line in (r[1] or "").split("\n"):
            holders.setdefault(key(line), set()).add(r[0])
    for r in lines.drop_shared_lines(docs).collect():
        own = (r.document.text or "").split("\n")
        kept = [x for x in own if len(key(x)) < 10 or min(holders[key(x)]) == r.document.doc_id]
        assert (r.kept_text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(own), len(own) - len(kept))


def test_repeated_stretches_go(docs, rows):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    for r in repeats.remove_repeats(docs, length=200).collect():
        text = texts[r.doc_id]
        cut = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                cut[i:i + 200] = b"\1" * 200
        assert r.kept == bytes(b for b, c in zip(text, cut) if not c)
        assert (r.n_removed, r.n_spans) == (sum(cut), len(bytes(cut).replace(b"\0", b" ").split()))


def test_near_copies_share_a_class(docs):
    classes = dict(neardup.near_duplicates(docs).collect())
    assert classes[4] == classes[5] == classes[6] == 4
    assert classes[0] == classes[1] == 0
    assert classes[13] == 13 and len(classes) == docs.count()


def test_classes_of_an_edited_text_match_all_pairs(spark):
    """Copies of one made-up text with few to many edits: some link only to others, not to the original."""
    draw = random.Random(9)
    first = [f"w{draw.randrange(10**6)}" for _ in range(150)]
    texts = [first]
    for _ in range(160):
        words = list(draw.choice([first, texts[-1]]))
        for at in draw.sample(range(150), draw.choice([1, 3, 4, 5, 6, 7])):
            words[at] = f"w{draw.randrange(10**6)}"
        texts.append(words)
    bags = [Counter(tuple(t[i:i + 5]) for i in range(146)) for t in texts]
    expected = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = (bags[a] & bags[b]).total()
            if both >= 0.8 * (292 - both):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if x == high else x for x in expected]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    classes = dict(neardup.near_duplicates(docs).collect())
    assert 1 < len(set(expected)) < len(texts)
    assert [classes[k] for k in range(len(texts))] == expected


def test_only_keeps_the_rows_of_the_given_ids(spark):
    texts = spark.range(-3000, 3000).selectExpr("id", "cast(id as string) text")
    ids = texts.where("id % 7 = 0").select("id")
    kept = common.only(texts, ids).collect()
    assert sorted(r.id for r in kept) == [k for k in range(-3000, 3000) if k % 7 == 0]
    assert all(r.text == str(r.id) for r in kept)


def test_signatures_estimate_weighted_similarity():
    weights = [Counter({k: k % 7 + 1 for k in range(300)}), Counter({k: k % 5 + 1 for k in range(60, 360)})]
    true = (weights[0] & weights[1]).total() / (weights[0] | weights[1]).total()
    of = np.repeat([0, 1], 300)
    names = np.array([k for w in weights for k in w], np.uint64)
    counts = np.array([n for w in weights for n in w.values()])
    same = [np.mean(np.equal(*neardup.signatures(of, neardup.mixed(names + np.uint64(1000 * k)), counts, 2)))
            for k in range(20)]
    assert abs(np.mean(same) - true) < 0.04


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 9 + 1), "en", s, "") for i, s in enumerate(["a"] * 900 + ["b"] * 300 + [None] * 30)]
    taken = {}
    for r, s in zip(sorted(mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()), [r[3] for r in rows]):
        assert 0 <= r.copies <= 3
        own = taken.setdefault(s, [0, r.target, r.source_size])
        own[0] += r.size * r.copies
    total = sum(v[2] for v in taken.values())
    assert taken[None][1] == pytest.approx(3 * taken[None][2])
    assert sum(v[1] for v in taken.values()) == pytest.approx(total)
    assert all(abs(v[0] - v[1]) <= 9 for v in taken.values())


@pytest.mark.parametrize("blank", [None, " \n"])
def test_mix_keeps_the_rows_of_a_source_without_words(spark, blank):
    rows = [(i, blank if i % 3 else "some words", "en", "blank" if i % 3 else "other", "") for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = {r.doc_id: (r.size, r.source_size, r.target, r.copies) for r in mixing.mix_sources(docs).collect()}
    assert mixed == {i: (0, 0, 0.0, 0) if i % 3 else (2, 40, 40.0, 1) for i in range(60)}
    assert mixing.mixed_documents(docs).count() == 20


def test_blank_documents_of_a_source_at_its_limit(spark):
    rows = [(i, None if i % 2 else "w w", "en", "b", "") for i in range(60)] + [(99, "w " * 9000, "en", "a", "")]
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(copies[i] == 3 for i in range(60))


def test_toxic_words_are_learned_and_generalise(spark):
    """The insults are made up for the test."""
    draw = random.Random(1)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(draw.choices(words, k=30) + (["zounderkite"] if i % 8 == 0 else []))) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(0, 400)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).where("doc_id >= 400").collect()
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 8 == 0) for r in scored]) > 0.97


def test_noise_is_less_likely_than_text(docs, spark):
    judged = perplexity.judge(docs.union(spark.createDataFrame(
        [(99, "##QX!! %%ZK## " * 9, None, None, "")], SCHEMA)), docs.where("doc_id between 4 and 13"))
    keep = {r.doc_id: r.keep for r in judged.collect()}
    assert not keep[99] and keep[4] and keep[0] and keep[1]


def _plain_perplexities(texts, trusted):
    """Interpolated modified Kneser-Ney over word pairs, in which pairs seen once are unknown."""
    def paired(text):
        return list(zip(["", *text.split()], [*text.split(), ""]))

    def discounts(counts):
        n = [max(1, sum(c == k for c in counts)) for k in range(5)]
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *(min(k, max(.1, k - (k + 1) * y * n[k + 1] / n[k])) for k in (1, 2, 3))]

    counts = Counter(p for t in trusted if t.split() for p in paired(t))
    before = Counter(w for _, w in counts)
    off, low = discounts(counts.values()), discounts(before.values())
    off[1] = 1
    freed = sum(low[min(c, 3)] for c in before.values())

    def chance(v, w):
        single = (before[w] - low[min(before[w], 3)] + freed / perplexity.SYMBOLS) / len(counts)
        after = [c for (first, _), c in counts.items() if first == v]
        if not after:
            return single
        own = counts[v, w]
        return (own - off[min(own, 3)] + sum(off[min(c, 3)] for c in after) * single) / sum(after)

    return [2 ** -np.mean([np.log2(chance(*p)) for p in paired(t)]) if t.split() else 1 for t in texts]


@pytest.mark.parametrize("common", [0, 12, perplexity.COMMON])
def test_perplexity_equals_a_plain_version(spark, common):
    draw = random.Random(3)
    texts = [" ".join(draw.choices("abcdefghij", range(1, 11), k=draw.randint(0, 30))) for _ in range(60)]
    texts += ["", " \n", "a new wörd", "j j j"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    model = perplexity.train(docs.where("doc_id < 40"), common=common)
    assert len(model.common) <= common and (model.rare.count() > 0) == (common < 100)
    found = [r.perplexity for r in perplexity.perplexities(docs, model).orderBy("doc_id").collect()]
    assert found == pytest.approx(_plain_perplexities(texts, texts[:40]), rel=1e-4)


def test_shuffled_words_are_less_likely(spark):
    draw = random.Random(5)
    follow = {w: draw.sample(range(300), 3) for w in range(300)}

    def told():
        words = [draw.randrange(300)]
        while len(words) < 80:
            words.append(draw.choice(follow[words[-1]]))
        return [f"w{w}" for w in words]

    rows = [(i, " ".join(told()), "en") for i in range(220)]
    rows += [(i + 1000, " ".join(draw.sample(t.split(), 80)), "en") for i, t, _ in rows[200:]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    keep = {r.doc_id: r.keep for r in perplexity.judge(docs, docs.where("doc_id < 200")).collect()}
    assert all(keep[i] and not keep[i + 1000] for i in range(200, 220))


def test_only_trusted_texts_are_shuffled(spark, docs, monkeypatch):
    seen, train = [], perplexity.train
    monkeypatch.setattr(perplexity, "train", lambda trusted, **_: seen.append(trusted) or train(trusted))
    perplexity.judge(docs, docs.where("doc_id > 12"))
    joins = [x for x in seen[0]._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join" in x]
    assert "getbit" in joins[1] and "getbit" not in joins[0]
    assert sorted(t or "" for t, in seen[0].select("text").collect()) == sorted(
        r.text or "" for r in docs.where("doc_id > 12").collect())


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    archive.write_token_files(none, str(tmp_path / "none"))
    for out in (packing.pack_documents(none), lines.drop_shared_lines(none), repeats.remove_repeats(none),
                neardup.near_duplicates(none), mixing.mix_sources(none), mixing.mixed_documents(none),
                perplexity.judge(none, none), archive.read_token_files(spark, str(tmp_path / "none"))):
        assert out.count() == 0


def test_texts_without_partners_are_not_shuffled(spark, docs):
    texts = docs.selectExpr("doc_id as id", "text")
    found = common.only(texts, texts.where("id % 3 = 0").select("id").distinct())
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join" in line]
    assert len(joins) == 2 and "getbit" in joins[1] and "getbit" not in joins[0]
    assert sorted(r.id for r in found.collect()) == [i for i in range(16) if i % 3 == 0]
