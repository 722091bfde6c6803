"""Corpus operators against brute force, round trips and held-out labels, on small rows
that the tests build: NULLs, empty, long and repeated texts, repeated ids."""

import os
import random
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skycast.llm import fingerprints, mixing, packing, quality, secrets, simhash, token_counts, token_files, toxicity, url_filter

random.seed(5)
VOCABULARY = ["".join(random.choices("abcdefghilmnorstu", k=random.randint(2, 8))) for _ in range(400)]

COMMON = "the water people were there before other these would first where little after never house between another thing still under".split()


def prose(n):
    return " ".join(random.choices(VOCABULARY, k=n))


BASE = prose(300)
TEXTS = [BASE, BASE, BASE + " more", None, "", "one", "two words", prose(4000), prose(60) + "\n\n  " + prose(5), "same\nsame\nsame", *[prose(80) for _ in range(20)]]
ROWS = [(i if i != 5 else None, t, "en", "hot" if i % 3 else None, None, "x", 1) for i, t in enumerate(TEXTS)] + [(0, BASE, "en", "hot", None, "x", 1)]
#: The last two columns clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def word_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def library_ids(path, text):
    return token_counts.tokenizer_of(path).encode(text or "", add_special_tokens=False).ids


def test_simhash_groups_match_brute_force(spark, docs, tmp_path):
    got = simhash.near_groups(simhash.with_fingerprints(docs), str(tmp_path / "g")).collect()
    prints = [simhash.text_fingerprint(r[1]) for r in ROWS]
    group = list(range(len(ROWS)))
    for _ in ROWS:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    smallest = defaultdict(lambda: 1 << 60)
    for g, r in zip(group, ROWS):
        smallest[g] = min(smallest[g], 1 << 60 if r[0] is None else r[0])
    want = Counter((r[0], p, smallest[g] if smallest[g] < 1 << 60 else None) for r, p, g in zip(ROWS, prints, group))
    assert Counter((r["row"]["doc_id"], r["fingerprint"], r["component_id"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(set(group))


def test_chunks_count_like_the_library(word_bpe):
    for path in (word_bpe, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")):
        def encode(t, own=token_counts.tokenizer_of(path)):
            return own.encode(t, add_special_tokens=False)

        for text in (prose(3000), "a" * 3000, "x<|endoftext|>" * 300, " \n" * 900 + "b", "é́ 12 " * 500):
            assert token_counts.count_in_chunks(text, encode, 300, 80) == len(library_ids(path, text))


def test_token_files_round_trip(docs, word_bpe, tmp_path):
    got = token_files.read_token_files(token_files.write_token_files(docs, str(tmp_path / "f"), word_bpe, end_id=2)).collect()
    want = Counter((r[0], zlib.crc32(array("I", library_ids(word_bpe, r[1]) + [2]).tobytes())) for r in ROWS)
    assert Counter((r["doc_id"], r["ids_crc32"]) for r in got) == want
    at = 0
    for r in sorted(got, key=lambda r: r["start"]):
        assert r["start"] == at
        at += r["n_tokens"]


def test_sequences_have_no_gaps_and_lose_nothing(docs, word_bpe, tmp_path):
    got = packing.pack(docs, str(tmp_path / "p"), word_bpe, end_id=0, size=512).collect()
    assert sum(r["length"] for r in got) == sum(len(library_ids(word_bpe, r[1])) + 1 for r in ROWS)
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 512


def test_pieces_go_to_their_places_in_step():
    counts = np.array([5000, 1, 700, 30])
    place, nth = packing.in_step(counts, np.arange(counts.sum()))
    assert len({*zip(place.tolist(), nth.tolist())}) == counts.sum() and (nth < counts[place]).all()
    for p, many in enumerate(counts):
        assert np.abs(np.cumsum(place == p) - many / counts.sum() * np.arange(1, counts.sum() + 1)).max() < 20


def test_sequences_follow_the_mix(spark, word_bpe, tmp_path):
    # One source has long texts, the other short ones; both have the same weight.
    rows = [(i, prose(330), "long") for i in range(400)] + [(1000 + i, prose(60), "short") for i in range(2200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixing.mixed(docs, {"long": 1, "short": 1}, block_chars=4096).orderBy("slot", "random").select("row.*", F.monotonically_increasing_id().alias("place")).write.parquet(str(tmp_path / "m"))
    got = packing.pack(spark.read.parquet(str(tmp_path / "m")), str(tmp_path / "p"), word_bpe, end_id=0, order="place").collect()
    n = max(r["sequence_id"] for r in got) + 1
    assert {r["sequence_id"] for r in got} == set(range(n)) and len({(r["sequence_id"], r["offset"]) for r in got}) == len(got) == len(rows)
    tokens = np.zeros((5, 2))
    for r in got:
        tokens[r["sequence_id"] * 5 // n, int(r["doc_id"] >= 1000)] += r["length"]
    shares = tokens[:, 0] / tokens.sum(1)
    assert np.abs(shares - tokens[:, 0].sum() / tokens.sum()).max() < 0.15, shares


def test_packing_is_close_to_the_least():
    lengths = [min(2048, int(random.lognormvariate(6.3, 1)) + 1) for _ in range(20_000)]
    assert packing.pack_lengths(Counter(lengths), 2048).n <= 1.005 * -(-sum(lengths) // 2048) + 1


@pytest.mark.parametrize("weights", [[0.5, 0.31, 0.19], [1, 1, 1], [1, 6000, 3999], [2**0.5, 3**0.5, 5**0.5, 0.01]])
def test_every_stretch_of_the_mix_is_less_than_a_block_off(weights):
    n, shares = 100_000, np.array(weights) / sum(weights)
    own = np.fromiter(mixing.schedule(mixing.whole_weights(weights), [0] * len(weights)), int, n)
    for i, share in enumerate(shares):
        assert np.abs(np.cumsum(own == i) - share * np.arange(1, n + 1)).max() < 1


def test_places_in_the_mix_are_worked_out_alike_from_anywhere():
    blocks, weights = [9000, 3, 12_000, 0, 700], [3.0, 0.001, 2.0, 1.0, 1.0]
    mix = mixing.Mix(blocks, weights)
    places = [[mix.place(s, b) for b in range(n)] for s, n in enumerate(blocks)]
    assert sorted(p for own in places for p in own) == list(range(sum(blocks)))
    assert all(own == sorted(own) for own in places)
    # Until the smallest runs dry, all follow their weights.
    for s, w in enumerate(weights):
        if s != 3:
            assert abs(sum(p < 4000 for p in places[s]) - 4000 * w / 6.001) < 1


def test_mix_keeps_every_document_once(docs):
    assert Counter(r["text"] for r in mixing.in_mixed_order(docs).collect()) == Counter(r[1] for r in ROWS)


def test_likeness_is_near_the_share_of_common_shingles(spark, tmp_path):
    a = prose(800).split()
    texts = [" ".join(a), " ".join(a[:600] + prose(200).split()), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    df = df.select("doc_id", ((F.col("doc_id") + 1) % 3).alias("next_id"), F.coalesce("text", F.lit("")).alias("text"), F.lit(texts[0]).alias("edited"))
    rows = {r["doc_id"]: r for r in fingerprints.edit_likeness(df, str(tmp_path / "f")).collect()}
    assert abs(rows[0]["near_next"] - 596 / 996) < 0.2 and rows[1]["near_next"] < 0.1
    assert rows[0]["near_edited"] == 1 and abs(rows[1]["near_edited"] - 596 / 996) < 0.2 and rows[2]["near_edited"] < 0.1


def test_quality_counts_repeats(spark):
    text = "a b c d a b c e\na b c\na b c\n\n"
    row = spark.createDataFrame([(text,), (None,)], "text string").select(quality.measures(F.col("text")).alias("m")).select("m.*").collect()
    assert (row[0]["n_words"], row[0]["n_repeat_words"], row[0]["n_dup_lines"]) == (14, 12, 1) and row[1]["n_words"] == 0


def test_votes_separate_good_from_bad():
    votes = np.array([[0, 0, 1], [-1, 0, 0], [0, -1, -1]])
    *odds, (_, prior, _) = quality.estimate(votes, np.array([90.0, 5, 5]))
    scores = [prior + sum(o[v + 1] for o, v in zip(odds, vote)) for vote in votes]
    assert scores[0] > 0 > max(scores[1:])


def test_secrets_are_found_and_replaced(spark, tmp_path):
    # Made-up credentials, in sentences of a language.
    def prose(n):
        return " ".join(random.choices(COMMON, k=n))

    upper = "".join(random.choices("0123456789ABCDEF", k=40))
    texts = [f"{prose(40)} password=hunter22 {prose(9)}"] + [f"{prose(40)} {upper[i:]}{upper[:i]} end" for i in range(30)] + [prose(200)] * 200 + [None, ""]
    df = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    out = {r["doc_id"]: r["text"] for r in secrets.redact(df, str(tmp_path / "r")).collect()}
    assert "hunter22" not in out[0] and "[assign]" in out[0]
    # A few random strings look as uneven as language does.
    assert sum(out[i].endswith("[random] end") for i in range(1, 31)) >= 25
    assert out[31] == texts[31] and out[231] is None and out[232] == ""


def test_few_long_texts_are_enough_to_tell_secrets(spark, tmp_path):
    # Made-up keys among long lower-case names, all in three long texts.
    def prose(n):
        return " ".join(random.choices(COMMON, k=n))

    def name():
        return "-".join(random.choices(COMMON, k=12))[:44]

    def key():
        return "".join(random.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=44))

    keys = [[key() for _ in range(20)] for _ in range(3)]
    texts = [" ".join(f"{prose(100)} {k} {prose(100)} {name()} {name()}" for k in own) for own in keys]
    out = {r["doc_id"]: r["text"] for r in secrets.redact(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), str(tmp_path / "r")).collect()}
    assert sum(k not in out[i] for i, own in enumerate(keys) for k in own) >= 50


def test_ordinary_strings_are_measured_like_candidates():
    for n in secrets.LENGTHS:
        strings = [("".join(VOCABULARY[i : i + 40]))[:n] for i in range(300)]
        strings += [s.upper() for s in strings[:50]] + [s.title() for s in strings[:50]] + [s[:9].upper() + s[9:] for s in strings[:50]] + ["z" * n]
        got = secrets.departures(np.frombuffer("".join(strings).encode(), np.uint8).reshape(-1, n))
        assert np.abs(got - [secrets.departure(s) for s in strings]).max() <= 1


def test_toxicity_tolerates_inserted_characters(spark):
    rows = [(1, prose(30) + " blockhead " + prose(9)) for _ in range(40)] + [(0, prose(40)) for _ in range(80)]
    machine = toxicity.fit(spark.createDataFrame(rows, "toxic int, text string"))
    scores = machine.score([prose(20) + " blockhead", "you block.head", "b l o c k h e a d you", prose(30), "", None])
    assert min(scores[:3]) > 0.3 > max(scores[3:])


def test_toxicity_tolerates_several_inserted_characters(spark):
    rows = [(1, prose(30) + " blockhead " + prose(9)) for _ in range(40)] + [(0, prose(40)) for _ in range(80)]
    machine = toxicity.fit(spark.createDataFrame(rows, "toxic int, text string"))
    forms = ["bl.ock.head", "b.l.o.c.k.h.e.a.d", "blo--ck*he_ad", "bloxckheyad", "blxockxhexad"]
    assert min(machine.score([f"{prose(20)} {f} you" for f in forms])) > 0.3 > max(machine.score([prose(30), "a-b.c d_e"]))


def test_toxicity_tells_one_chance_beginning_from_several():
    # Invented insults that share a beginning, which clean words have now and then by chance.
    endings = VOCABULARY[:60]
    toxic = [prose(30).split() + ["zorkal" + e for e in random.sample(endings, 4)] for _ in range(60)]
    clean = [prose(30).split() + ["zorkal" + random.choice(endings)] * (i % 4 == 0) for i in range(240)]
    marks = toxicity.choose_landmarks([[*set(d)] for d in toxic], [[*set(d)] for d in clean])
    assert any("zorkal".startswith(m.strip("^")) or m.strip("^").startswith("zorkal") for m in marks)
    machine = toxicity.Machine(marks, np.zeros(len(marks)), 0.0, 1.0, 0.0)
    x = np.stack([machine.features(" ".join(d)) for d in toxic + clean])
    w, bias = toxicity.fit_linear(x, np.r_[np.ones(len(toxic)), -np.ones(len(clean))])
    found = x @ w + bias > 0
    assert found[: len(toxic)].mean() > 0.95 and found[len(toxic) :].mean() < 0.05


def test_longest_url_rule_wins(spark):
    urls = ["https://A.example.org/es/1?x", "http://example.org/fr", "no address", None, "http://x.com/de/7", "http://y.net/en/"]
    got = {r["page_id"]: r for r in url_filter.judge_urls(spark.createDataFrame([*enumerate(urls)], "page_id long, url string"), url_filter.RULES, trees=2).collect()}
    assert [got[i]["rule"] for i in range(6)] == ["example.org/es/", "org/", None, None, "com/de/", None]
    assert got[0]["host"] == "a.example.org" and got[3]["host"] == got[3]["path"] == ""


def test_pipeline_stages_take_empty_tables(spark, docs, tmp_path):
    tables = str(tmp_path)
    docs.select("doc_id", "text", "lang", "source", "n_chars").limit(0).write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    assert corpus_pipeline.run(spark, tables).count() == 0
