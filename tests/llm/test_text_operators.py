"""Exact round trips and brute-force checks of scanning, formatting, fingerprints, scoring and tokenization."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starforge.llm import language_model
from starforge.llm.chat import escape, format_conversations, read_replies, read_turns, reply_examples, reply_targets, unescape
from starforge.llm.count_filter import CountFilter, build_segment, count_at, levels
from starforge.llm.language_model import fit_words, score_texts
from starforge.llm.personal_data import all_spans, find_personal_data, pattern_spans, redact_personal_data
from starforge.llm.pieces import SPACE, Vocabulary, combine, mark
from starforge.llm.secrets import scan_versions
from starforge.llm.semi_markov import KINDS, _examples, lattice, trained_model
from starforge.llm.sketches import containment, fingerprint, merge
from starforge.llm.texts import mix
from starforge.llm.tokenization import decode_documents, default_vocabulary, encode_documents


def test_conversations_read_back(spark):
    # Made up: texts full of the template's own marks.
    odd = ["<|user|>", "<\\|x", "a <|/|>\n b", "\\<\\\\|", "", None, "<|<|", "é 😀"]
    rows = [(c, t, ["user", "assistant", "tool|> x", None][(t + c) % 4], odd[(t * 3 + c) % 8]) for c in range(9) for t in range(c)] + [(3, 0, "user", "again"), (None, 1, "assistant", "x")]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    replies = {r.conv_id: r.replies for r in read_replies(reply_targets(formatted)).collect()}
    turns = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in formatted.select("conv_id", read_turns(F.col("text")).alias("turns")).collect()}
    for conv in {r[0] for r in rows}:
        expected = [(r, x) for _, r, x in sorted((t, r or "", x or "") for c, t, r, x in rows if c == conv)]
        assert turns[conv] == expected
        assert replies.get(conv, []) == [x for r, x in expected if r == "assistant"]
    assert reply_examples(formatted).where("substring(text, 1, loss_start) not like '%<|assistant|>'").isEmpty()


def test_examples_of_a_long_conversation(spark):
    """Positions go on over blocks of turns, and both forms of the examples say the same."""
    # Made-up turns.
    rows = [(1, t, "assistant" if t % 2 or t > 900 else "user", f"<| é{t}" * (t % 4)) for t in range(1000)] + [(2, 0, "user", "no reply")]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    whole = {r.conv_id: r.text for r in formatted.collect()}
    targets = {r.example: r for r in reply_targets(formatted).collect()}
    replies = [text for _, t, role, text in rows if role == "assistant"]
    assert len(targets) == len(replies)
    for r in reply_examples(formatted).collect():
        target = targets[r.example]
        assert target.target == r.text[r.loss_start :] and len(r.text) == r.loss_end
        assert target.target == replies[r.example].replace("<|", "<\\|")
        assert whole[1][: target.context_chars] + target.target == r.text
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()


def test_escaping_is_reversible(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choice("<|\\a/>") for _ in range(12)) for _ in range(500)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert rows.where((unescape(escape(F.col("text"))) != F.col("text")) | escape(F.col("text")).contains("<|")).isEmpty()


def test_secret_spans_and_ledger(spark, scratch_dir):
    # Made-up credentials.
    texts = ['token = "' + "ab12" * 10 + '"', "secret: token: abcdefghij", "é AKIA" + "Z" * 12 + " password=short", None, "api_key=x1234567 Api_Key : y1234567", "ghp_" + "a1" * 20]
    rows = spark.createDataFrame([(i % 6, f"path{i}", texts[i % 6]) for i in range(12)], "version long, path string, text string")
    base = [(0, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8), (1, "AKIA[A-Z0-9]+", 16), (2, "[0-9a-f]+", 32)]
    found = {r.path: [(s.start, s.rank, s.end) for s in r.spans if s.rank < 3] for r in scan_versions(rows, "text", scratch_dir + "/ledger").collect()}
    for i in range(12):
        expected = [(m.start(), k, m.end()) for k, p, n in base for m in re.finditer(p, texts[i % 6] or "") if len(m[m.re.groups]) >= n]
        assert found[f"path{i}"] == sorted(expected)
    scanned = spark.read.parquet(scratch_dir + "/ledger").count()
    again = scan_versions(rows.union(spark.createDataFrame([(9, "new", "passwd=abcdefgh")], rows.schema)), "text", scratch_dir + "/ledger")
    assert again.where("size(spans) > 0").count() == 9
    assert spark.read.parquet(scratch_dir + "/ledger").count() == scanned + 1


def test_secrets_in_clean_and_very_full_texts(spark, scratch_dir):
    # Made-up hashes, with gaps of different lengths; some are too short to count.
    draw = random.Random(6)
    full = "".join("é" * draw.randrange(1, 4) + "%x" % draw.getrandbits(4 * draw.choice([30, 40, 50])) for _ in range(20_000))
    rows = spark.createDataFrame([("full", full, None), ("clean", "nothing here", 1), ("none", None, 2), ("clean", "nothing here", 1)], "path string, text string, blob int")
    found = scan_versions(rows, "text", scratch_dir + "/full")
    assert found.columns == ["path", "blob", "spans"]
    spans = {r.path: [(s.start, s.end) for s in r.spans] for r in found.collect()}
    assert spans == {"full": [m.span() for m in re.finditer("[0-9a-f]{32,}", full)], "clean": [], "none": []}
    assert spark.read.parquet(scratch_dir + "/full").count() == 3
    assert scan_versions(rows.limit(0), "text", scratch_dir + "/full").isEmpty()
    assert spark.read.parquet(scratch_dir + "/full").count() == 3


def test_fingerprints(spark):
    draw = random.Random(3)
    words = [f"w{draw.randrange(500)}" for _ in range(2000)]
    long, part, other = " ".join(words), " ".join(words[300:700]), " ".join(f"v{i}" for i in range(400))
    rows = spark.createDataFrame([(long, part, other, None, "a b")], "a string, b string, c string, n string, s string").select(*[fingerprint(F.col(c)).alias(c) for c in "abcns"])
    r = rows.select(*[containment(F.col(x), F.col(y)).alias(x + y) for x, y in ("aa", "ab", "ac", "nn", "na", "ss")], F.size("a").alias("size"), (containment(merge(F.col("a"), F.col("c")), F.col("c"))).alias("merged")).first()
    assert (r.aa, r.nn, r.na, r.ss, r.merged) == (1, 1, 0, 1, 1)
    assert r.ab > 0.98 and r.ac == 0 and abs(r["size"] / 1996 - 0.25) < 0.05


def test_fingerprints_equal_those_of_all_hashes(spark):
    """Also for texts with fewer hashes than a fingerprint keeps in any case."""
    draw = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    parts = [(0, 400), (10, 15), (100, 103), (200, 212), (195, 240), (50, 350), (0, 0)]
    texts = [" ".join(words[a:b]) for a, b in parts] + [" ".join(draw.choices(words[:3], k=40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", fingerprint(F.col("text")).alias("kept"), fingerprint(F.col("text"), 0.9999999).alias("all"))
    pairs = docs.crossJoin(docs.select(F.col("id").alias("id2"), F.col("kept").alias("kept2"), F.col("all").alias("all2")))
    limit = -(2**62)

    def chosen(hashes):
        return [x for i, x in enumerate(sorted(hashes)) if x < limit or i < 8]

    for r in pairs.select("*", merge(F.col("kept"), F.col("kept2")).alias("both"), containment(F.col("kept"), F.col("kept2")).alias("share")).collect():
        assert r.kept == chosen(r.all)
        assert r.both == chosen({*r.all, *r.all2})
        if r.all and r.all2 and {*r.all} <= {*r.all2}:
            assert r.share in (1, None)
        if len(r.all) < 8 and len(r.all2) < 8 and r.all and r.all2:
            assert r.share == len({*r.all} & {*r.all2}) / min(len(r.all), len(r.all2))


def test_counts_in_a_bloom_filter():
    items, counts = mix(np.arange(20_000, dtype=np.uint64)), np.random.default_rng(1).geometric(0.2, 20_000)
    place = items >> np.uint64(62)
    held = CountFilter({i: build_segment(items[place == i], counts[place == i]) for i in range(4)}, 2)
    assert (held.levels(items) >= levels(counts)).all() and (held.levels(items) == levels(counts)).mean() > 0.98
    assert (held.levels(mix(np.arange(30_000, 50_000, dtype=np.uint64))) > 0).mean() < 0.05
    assert count_at(np.array([0, 1, 2])).tolist() == [0, 1, 2.5]


def test_language_model(spark):
    draw = random.Random(5)
    line = lambda: " ".join(f"{a} {a}tail" for a in draw.choices("Ab cd ef gh ij".split(), k=10))
    texts = [line() for _ in range(300)] + [None, "", "\tNEW  words é "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, exact = fit_words(docs.where("doc_id < 200"))
    split = [[w for w in re.split("[\x20\x09-\x0d]+", (t or "").lower()) if w] + [0] for t in texts]
    counts = Counter(w for s in split[:200] for w in s)
    whole = model.tokens + 0.1 * (len(counts) + 1)
    assert model.tokens == sum(counts.values())
    found = {r.doc_id: r for r in score_texts(docs, model, exact).collect()}
    for i, s in enumerate(split):
        assert (found[i].n_tokens, found[i].n_known) == (len(s), sum(w in counts for w in s))
        assert found[i].base_score == pytest.approx(sum(np.log10((counts[w] + 0.1) / whole) for w in s))
    shuffled = spark.createDataFrame([(i, " ".join(draw.sample(texts[i].split(), 20))) for i in range(200, 300)], docs.schema)
    better = score_texts(shuffled, model, exact).agg(F.sum("score")).first()[0]
    assert sum(found[i].score for i in range(200, 300)) > better


def test_words_that_may_follow_share_at_most_all_of_the_probability(spark):
    """Also after a word whose followers' counts are all just above a power of two."""
    texts = [f"a {w}" for i, w in enumerate("bcdefgh") for _ in range(2 ** (i % 4))] + ["a", "b c d"]
    model, _ = fit_words(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    after = lambda w: 10.0 ** language_model._log_shares(model, model.counts, language_model._tokens(pa.array([f"a {w}"]))[0])
    # The end mark follows in place of a word; one word the model never saw stands for all such.
    ends = 10.0 ** language_model._log_shares(model, model.counts, language_model._tokens(pa.array(["a"]))[0])[1]
    total = sum(after(w)[1] for w in "abcdefgh") + after("unseen")[1] + ends
    assert 0.5 < total <= 1.0 + 1e-9


def test_language_model_keeps_rare_pairs_in_any_number_of_blocks(spark, monkeypatch):
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words), " ".join(random.Random(2).sample(words, 300)), "w1 w2 new", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = []
    for size in (1 << 26, 100):
        monkeypatch.setattr(language_model, "BLOCK_BYTES", size)
        model, exact = fit_words(docs.where("doc_id = 0"))
        scores.append({r.doc_id: r.score for r in score_texts(docs, model, exact).collect()})
        assert (len(model.counts) > 1) == (size == 100)
    assert scores[0] == pytest.approx(scores[1])
    assert scores[0][0] > scores[0][1] + 100


def test_personal_data_spans(spark):
    # Made-up addresses and numbers.
    texts = ["mail a.b@x.example.com, or +1 (555) 010-0199!", "host 10.0.0.256 and 10.0.0.25.7", "4111 1111 1111 1111 x@y", None, "é call (555) 010-0199 now", "9" * 5000, "@" * 300 + "a" * 3000]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    base = [[(s.kind, s.start, s.end) for s in r.base] for r in found]
    assert base == [[("email", 5, 22), ("phone", 27, 44)], [("ip", 20, 29)], [("card", 0, 19)], [], [], [], []]
    assert [(s.kind, s.start, s.end) for s in found[4].spans] == [("phone", 7, 21)]
    cleaned = redact_personal_data(spark.createDataFrame([(1, texts[0]), (2, None)], "id long, text string")).orderBy("id").collect()
    assert [r.text for r in cleaned] == ["mail [email], or [phone]!", None]


def test_patterns_equal_plain_regular_expressions():
    draw = random.Random(7)
    email, ip = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(draw.choice("ab1.@ 2-+") for _ in range(30))
        expected = [("email", *m.span()) for m in email.finditer(text)] + [("ip", *m.span()) for m in ip.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s for s in pattern_spans(text) if s[0] in ("email", "ip")] == expected


def test_span_model_on_lines_it_was_not_trained_on():
    model, right, marked, found = trained_model(), 0, 0, 0
    for text, spans in _examples(300, 77):
        decoded = set(model.decode(text))
        right, marked, found = right + len(decoded & spans), marked + len(spans), found + len(decoded)
    assert right > 0.7 * marked and right > 0.8 * found


def test_spans_in_lines_written_by_hand():
    # Made up: addresses of example domains, fictitious phone numbers and card numbers for tests.
    model = trained_model()
    lines = {
        "Call me on 555 010 0199 after six.": ["555 010 0199"],
        "Tel. 555-010-0199 ext 4, or text (555) 010-0142": ["(555) 010-0142", "555-010-0199"],
        "write to jane.roe (at) example (dot) org please": ["jane.roe (at) example (dot) org"],
        "Paid with Visa 4111.1111.1111.1111 on Monday": ["4111.1111.1111.1111"],
        "4111111111111111 4111111111111111": ["4111111111111111"] * 2,
        "Order 20231 shipped on 2024-05-17 with 3 items": [],
        "The population grew from 123456 to 234567": [],
        "ISBN 978-3-16-148410-0, version 10.4.22 build 7781": [],
        "In 1998 there were 1200 2300 3400 4500 cases": [],
    }
    for line, expected in lines.items():
        assert sorted(line[a:b] for _, a, b in all_spans(line, model)[1]) == expected


@pytest.mark.parametrize(("high", "mark"), [(10**4, " "), (10**6, " "), (10**4, "\n"), (10**10, "\n"), (10**3, "-")])
def test_tables_of_plain_numbers_stay_unmarked(high, mark):
    draw = random.Random(high)
    assert all_spans("values " + mark.join(str(draw.randrange(high)) for _ in range(4000)), trained_model()) == ([], [])


def test_decoding_equals_the_best_of_all_readings():
    model, draw = trained_model(), random.Random(4)

    def best(steps, at):
        """The highest score of all ways to read the tokens from ``at`` on."""
        if at == len(steps):
            return 0.0
        return max([best(steps, at + 1), *(model.score(k, f) + best(steps, at + n) for n, _, _, f in steps[at] for k in KINDS)])

    for _ in range(200):
        text = "".join(draw.choice(["555", "0199", "4111", "1111", " ", "-", "+", "a", "@", ".com"]) for _ in range(11))
        steps = list(lattice(text))
        scores = {(k, s, e): model.score(k, f) for spans in steps for _, s, e, f in spans for k in KINDS}
        found = model.decode(text)
        assert all(a[2] <= b[1] for a, b in zip(found, found[1:]))
        assert sum(scores[span] for span in found) == pytest.approx(best(steps, 0))


def small_vocabulary():
    merges = ["th", "the", "he", SPACE + "t", SPACE + "the", "in", "ing", "er", "ere", SPACE * 2, "an", "and", "nd", "ab", "ba", "aba", "bab"]
    letters = [*"abdeghinrt", SPACE]
    pieces = [f"<0x{i:02X}>" for i in range(256)] + merges + letters
    return Vocabulary(pieces, [0.0] * 256 + [-float(i) for i in range(len(merges))] + [-99.0] * len(letters), byte_ids=range(256)), merges


def merged(text, merges):
    parts = list(text)
    while True:
        options = [(merges.index(a + b), i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in merges]
        if not options:
            return parts
        _, at = min(options)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]


def test_path_search_equals_merging_and_chunks_agree():
    vocabulary, merges = small_vocabulary()
    draw = random.Random(6)
    for _ in range(300):
        text = "".join(draw.choice("ab the ing and é\n") for _ in range(draw.randrange(0, 60)))
        expected = merged(mark(text), merges)
        ids = [i for p in expected for i in ([vocabulary.ids[p]] if p in vocabulary.ids else p.encode())]
        assert vocabulary.encode(text).tolist() == ids
        assert vocabulary.decode(vocabulary.encode(text)) == text
        whole = mark(text)
        cuts = [*range(0, len(whole), 11), len(whole)] if len(whole) % 11 else [*range(0, len(whole) + 1, 11)]
        parts = list(zip(cuts, cuts[1:]))
        traced = [vocabulary.trace(whole, a, b, *c) for (a, b), c in zip(parts, combine([vocabulary.transfer(whole, a, b) for a, b in parts]))]
        assert np.frombuffer(b"".join(traced), np.int32).tolist() == ids


def test_encoding_equals_the_reference_library(spark):
    processor = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=default_vocabulary())
    draw = random.Random(9)
    texts = ["".join(draw.choice("etaoin shrdlu\n é😀") for _ in range(n)) for n in (1, 50, 900, 4000)] + ["ab" * 2000, " " * 1500, "", None, "a b", "so é the\n" * 8000]
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    encoded = encode_documents(docs, Vocabulary.load(default_vocabulary()), giant=1000)
    assert sorted((r.doc_id, r.ids) for r in encoded.collect()) == sorted((i // 2, processor.encode(t or "")) for i, t in enumerate(texts))
    decoded = decode_documents(encoded, Vocabulary.load(default_vocabulary())).collect()
    assert sorted((r.doc_id, r.text) for r in decoded) == sorted((i // 2, t or "") for i, t in enumerate(texts))
