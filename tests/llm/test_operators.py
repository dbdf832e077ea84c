"""The corpus operators on small tables that the tests make up, odd rows included."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keelson.llm import contamination, html_text, line_dedup, mixing, ngram_join, quality_model, quality_rules, token_files, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, node string"


def words(seed: int, count: int, vocabulary: int = 4000) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, short and blank ones, a null in every column, a column with a clashing name."""
    rows, draw = [], random.Random(5)
    for base in range(12):
        text = words(base, 30 + 12 * base)
        for copy in range(4):
            own = list(text)
            for _ in range(copy):
                own[draw.randrange(len(own))] = f"x{draw.randrange(999)}"
            rows.append((100 * base + copy, " ".join(own), "en", f"s{base % 3}", "n"))
        rows.append((100 * base + 9, " ".join(text), "en", None, None))
    rows += [(5001, None, None, None, None), (5002, "", "en", "s0", None), (5003, " \n\t", "en", "s1", None),
             (5004, "a b", "en", "s1", None), (5005, "A  b", "de", "s2", None), (None, "a b", "en", "s1", None),
             (5006, " ".join(words(77, 6000)), "en", "s1", None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_components_equal_brute_force(docs):
    rows = [(r.doc_id, shingle_set(r.text)) for r in docs.collect()]
    label = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    smallest = {}
    for (doc, _), x in zip(rows, label):
        smallest[x] = min(filter(lambda v: v is not None, (smallest.get(x), doc)), default=None)
    expected = Counter((doc, len(s), smallest[x] if s else doc) for (doc, s), x in zip(rows, label))
    assert Counter(map(tuple, ngram_join.similar_documents(docs).collect())) == expected
    assert len({c for _, _, c in expected}) < len(rows) - 20


def test_short_texts_inside_longer_ones_are_linked(spark):
    """Pairs of 30 to 32 shingles, wholly contained in texts of 40 to 42."""
    rows = []
    for i in range(90):
        text = words(3000 + i, 44 + i % 3, 10**9)
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(text[:34 + i % 3]))]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in found) and len(found) == len(rows)


def test_components_of_an_empty_table(spark, docs):
    assert ngram_join.similar_documents(docs.limit(0)).collect() == []


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and rows == sorted(rows, key=rows.index)
    targets = {r.target: 0 for r in rows}
    for r in rows:
        assert r.taken == r.copies * r["size"] <= 3 * r["size"]
        targets[r.target] += r.taken
    total = sum(r["size"] for r in rows)
    assert sum(targets) == pytest.approx(total, rel=1e-6) or len(targets) < 4
    assert sum(targets.values()) == pytest.approx(total, rel=0.5)
    assert sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer
    path = token_files.default_tokenizer()
    token_files.write_token_files(docs.where("doc_id is not null"), f"file://{tmp_path}/corpus", path)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, f"file://{tmp_path}/corpus").collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for doc, text in sorted((r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[doc].start, got[doc].n_tokens, bytes(got[doc].ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)


def test_blocks_decode_from_any_checkpoint():
    draw = np.random.default_rng(3)
    ids = np.minimum(draw.zipf(1.3, 400_000), 50_000).astype(np.int64)
    frequencies = token_files.scaled_frequencies(np.bincount(ids, minlength=50_257))
    assert frequencies.sum() == 1 << token_files.TABLE_BITS
    stream, states, places = token_files.encode_block(ids, frequencies)
    symbols = np.repeat(np.arange(len(frequencies)), frequencies)
    read = lambda *part: token_files.decode_block(stream.astype(np.uint64), states, places, len(ids), frequencies, symbols, *part)
    assert (read() == ids).all()
    step = token_files.CHECKPOINT_ROWS * token_files.LANES
    assert (read(1, 3) == ids[step:3 * step]).all() and len(states) == 4


def test_pieces_give_the_same_ids_as_whole_texts():
    encoder, draw = token_files.Encoder(token_files.default_tokenizer(), "<u2"), random.Random(4)
    for _ in range(3000):
        text = "".join(draw.choice(["a", "B", " ", " ", "\n", "\t", "'s", ".", " ", "é", "\0"]) for _ in range(draw.randrange(10)))
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_new_pieces_are_encoded_in_groups_with_the_ids_of_whole_texts():
    encoder, draw = token_files.Encoder(token_files.default_tokenizer(), "<u2"), random.Random(5)
    # Made-up texts with blanks of all kinds, marks, contractions and letters beyond ASCII.
    parts = ["a", "Bc", "7", " ", " ", " ", "\n", "\t", "'s", "'", ".", ",-", "é", "à", "語", "’", "\x1c", "\x85", "\xa0", "\u1680", "\u180e", "\u2003", "\u2028", "\u205f", "\u3000", "\u200b"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(14))) for _ in range(20_000)]
    expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    offsets, ids = encoder.encode_texts(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == expected
    special = ["a <|endoftext|> b", None, ""]
    offsets, ids = encoder.encode_texts(pa.array(special))
    assert ids.tolist() == encoder.tokenizer.encode(special[0], add_special_tokens=False).ids and offsets.tolist() == [0, len(ids), len(ids), len(ids)]

    asked, plain = [], encoder._plain
    encoder._plain = lambda texts: asked.extend(texts) or plain(texts)
    encoder.encode_texts(pa.array([" ".join(words(6, 500)), " ".join(f"{w}q" for w in words(7, 500))]))
    assert 0 < len(asked) < 50


def test_quality_model_separates_held_out_texts(spark):
    good = [(i, " ".join(words(i, 80)) + ".", 1) for i in range(160)]
    bad = [(1000 + i, " ".join(w.upper() + "!!" for w in words(i, 80)), 0) for i in range(80)]
    table = spark.createDataFrame([*good, *bad, (1, None, 1), (2, "x", None)], "doc_id bigint, text string, label int")
    model = quality_model.fit_quality(table.where("doc_id % 4 != 2"))
    rows = quality_model.score_quality(table.where("doc_id % 4 = 2 and label is not null"), model).collect()
    assert len(rows) == 60 and all((r.score >= 0.7) == bool(r.label) for r in rows)


def test_severity_orders_three_grades(spark):
    """Grades are planted by made-up marker words."""
    rows = []
    for i in range(360):
        grade = i % 3
        rows.append((i, " ".join(words(i, 40, 200) + ["grumk"] * (grade > 0) + ["zworp"] * (grade > 1)), grade))
    table = spark.createDataFrame([*rows, (999, None, 1), (998, "", None)], "doc_id bigint, text string, grade int")
    model = toxicity.fit_severity(table.where("doc_id % 5 != 0"))
    scored = toxicity.score_severity(table, model).collect()
    held_out = [r for r in scored if r.doc_id % 5 == 0]
    assert np.mean([round(r.severity) == r.grade for r in held_out]) > 0.95
    assert {r.severity for r in scored if not r.text} == {0.0}


def test_quality_counts_equal_brute_force(docs):
    def expected(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = list(zip(w, w[1:], w[2:]))
        count = Counter(runs)
        return len(w), sum(map(len, w)), len({i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(3)})

    own = docs.sparkSession.createDataFrame([(7, "a b c a b c d #$\nx\n\nx\n"), (8, None)], "doc_id bigint, text string")
    table = own.selectExpr("doc_id", "text", "'en' lang", "'s' source", "'n' node").unionByName(docs)
    texts = {r.doc_id: r.text for r in table.collect()}
    rows = {r.doc_id: r for r in quality_rules.filter_by_group(table).collect()}
    for doc, r in rows.items():
        assert (r.n_words, r.word_chars, r.n_repeat_words) == expected(texts[doc])
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.base_failed and r.kept)
    assert (rows[7].n_symbols, rows[7].n_dup_lines) == (2, 1)


def test_repeated_lines(spark):
    line = " ".join(words(1, 30))
    near = line.replace(line.split()[10], "other", 1)
    table = spark.createDataFrame([(2, f"{line}\nalone one\n\n"), (1, near), (3, f"unlike\n{line}"), (4, None), (5, "")],
                                  "doc_id bigint, text string")
    found = line_dedup.repeated_lines(table)
    assert sorted(map(tuple, found.collect())) == [(2, 0, 1, 0), (3, 1, 1, 0)]
    left = {r.doc_id: r.text for r in line_dedup.drop_lines(table, found).collect()}
    assert left == {1: near, 2: "alone one\n\n", 3: "unlike", 4: None, 5: ""}


def test_lines_with_one_changed_letter_repeat_and_different_addresses_do_not(spark):
    names = "harbour lantern meadow copper violet thunder basket marble winter saddle orchard pencil".split()
    draw, rows = random.Random(2), []
    for i in range(40):
        line = " ".join(draw.sample(names, 10))
        at = draw.choice([k for k, c in enumerate(line) if c != " "])
        rows += [(2 * i, line), (2 * i + 1, f"{line[:at]}#{line[at + 1:]}")]
    sites = [(1000 + i, f"https://www.{a}-{b}.example") for i, (a, b) in enumerate(zip(names, reversed(names)))]
    unspaced = [(2000, "x" * 12 + "abcdefghijklmnop"), (2001, "x" * 12 + "qrstuvwzy0123456"), (2002, "ab"), (2003, "cd")]
    table = spark.createDataFrame([*rows, *sites, *unspaced], "doc_id bigint, text string")
    found = {r.doc_id: r.kept_id for r in line_dedup.repeated_lines(table).collect()}
    assert found == {2 * i + 1: 2 * i for i in range(40)}


def test_benchmark_items_are_found(spark, docs):
    item, other = words(900, 36), words(901, 30)
    reworded = [w for i, w in enumerate(item) if i % 9]
    rows = [(1, " ".join(words(5, 70) + item + words(6, 40)).upper().replace("W", "w"), "en", "s", None),
            (2, " ".join(words(7, 20) + reworded + words(8, 90)), "en", "s", None), (3, None, "en", "s", None)]
    table = docs.where("doc_id is not null and doc_id > 50").unionByName(spark.createDataFrame(rows, SCHEMA))
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(other)), (12, None)], "item_id bigint, text string")
    assert sorted((r.doc_id, r.item_id) for r in contamination.contaminated_documents(table, benchmark).collect()) == [(1, 10), (2, 10)]


def test_common_subsequence():
    assert contamination.common_subsequence([1, 2, 3, 4, 2], [2, 9, 3, 2, 4]) == 3
    assert contamination.common_subsequence([1], []) == 0


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("a &lt; b", "a < b"), ("<p>a<p>b<br>c", "a\n\nb\nc"),
    ("<ul><li>x<li>y<ol start=4><li>z</ol></ul>", "- x\n- y\n  4. z"),
    ("<table><tr><th>Name<th>N<tr><td>abcdef<td>1</table>", "Name    N\nabcdef  1"),
    ("<script>a<b</script>t<div hidden>no</div><p style='display:none'>no</p>", "t"),
    ("<html><head><title>t</title><meta charset=x><body><p>a", "a"), ("<head><style>b</style><p>a</p>", "a"), ("<head><title>t</title>a", "a"),
    ("<table><colgroup><col><tr><td>a<td>b</table>", "a  b"), ("<table><colgroup><col><tbody><tr><td>a</table>", "a"),
    ("<table><form><tr><td>a<td>b</form></table>", "a  b"), ("<table><tr><form><td>a<td>b</tr></form></table>", "a  b"),
    ("<table><caption>c<tr><td>a<tbody><tr><td>b</table>", "c\na\nb"), ("<div><tr><td>a</td></tr></div>", "a"),
    ("<table><template><tr><td>no</template><tr><td>a</table>", "a"),
    ("<a title='the hidden valley'>a</a><b style='backface-visibility: hidden'>b</b><i data-x='display:none'>c</i>", "abc"),
    ("<p HIDDEN>no</p><p aria-hidden=true>no</p><p style=\"color:red; Visibility : hidden !important\">no</p>a", "a"),
    ("<ol title='x start=7'><li>a</ol><ol start='3'><li>b</ol>", "1. a\n\n3. b"),
    ("<pre>a  b\n c</pre>", "a  b\n c"), ("</b><<i>x</td>", "<x"), ("<!-- open", ""),
])
def test_visible_text(page, text):
    assert html_text.visible_text(page) == text


def test_line_components_equal_brute_force(spark):
    """Made-up lines that vary one text, each in its own words, so that many are alike only through others."""
    draw, base = random.Random(11), words(3, 40)
    lines = [" ".join(base)]
    for _ in range(90):
        own = list(base)
        for _ in range(draw.randrange(1, 5)):
            own[draw.randrange(len(own))] = f"x{draw.randrange(999)}"
        lines.append(" ".join(own))
    sets = [{line[k:k + line_dedup.SHINGLE] for k in range(len(line) - line_dedup.SHINGLE + 1)} for line in lines]
    label = list(range(len(lines)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.kept_id for r in found} == {i: x for i, x in enumerate(label) if i != x} and len(found) > 30


def plain_shingles(line):
    line = line.strip(" ").lower()
    return {line[k:k + line_dedup.SHINGLE] for k in range(max(1, len(line) - line_dedup.SHINGLE + 1))} if line else set()


def test_line_shingles_and_bitmaps_against_plain_sets():
    draw = random.Random(8)
    lines = ["", "a", "abcd", "ABCDE", " abcde ", "\u00c9t\u00e9 \U0001f600 na\u00efve", "aaaaaaaaaaaa", *[
        "".join(draw.choice("abc \u00e9") for _ in range(draw.randrange(1, 90))) for _ in range(60)]]
    rows, hashes = line_dedup.line_shingles(pa.array(lines))
    found = [set(hashes[rows == k].tolist()) for k in range(len(lines))]
    plain = [plain_shingles(line) for line in lines]
    bits = line_dedup.bitmaps(rows, hashes, len(lines))
    for a, x, p in zip(found, bits, plain):
        for b, y, q in zip(found, bits, plain):
            assert (len(a), len(a & b)) == (len(p), len(p & q))
            assert sum((int(s ^ t) & (1 << 64) - 1).bit_count() for s, t in zip(x, y)) <= len(a ^ b)


def test_lines_that_share_a_band_stay_together_in_batches_of_every_size():
    """Made-up bands and lines."""
    draw = random.Random(3)
    rows = sorted((draw.randrange(60), draw.randrange(25)) for _ in range(150))
    pairs = {(x, y) for a, x in rows for b, y in rows if a == b and x < y}
    for size in (1, 2, 7, 40, 150):
        parts = [rows[k:k + size] for k in range(0, len(rows), size)]
        batches = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part)], ["band", "node"]) for part in parts]
        found = [(r["band"], r["node"]) for b in line_dedup._shared_batches(iter(batches)) for r in b.to_pylist()]
        assert {(x, y) for a, x in found for b, y in found if a == b and x < y} == pairs


def test_bands_of_lines_survive_packing_and_split_at_gaps_in_size():
    """Made-up bands: lines 1 to 3 share all of them, but line 3 is too long to be similar."""
    bands = np.arange(1, 17, dtype=np.uint64) * np.uint64(0x0F1E2D3C4B5A6978)
    batch = pa.RecordBatch.from_pydict({"node": [1, 2, 3, 4], "n": [75, 100, 200, 100], "bands": [bands.tobytes()] * 3 + [(~bands).tobytes()]})
    parts = list(line_dedup._packed_bands(iter([batch])))
    found = [r for b in line_dedup._sorted_bands(iter(parts), 75) for r in b.to_pylist()]
    assert sorted(r["node"] for r in found) == [1] * 16 + [2] * 16
    assert len({r["band"] for r in found}) == 16


def test_bitmaps_tell_long_lines_apart():
    """Made-up hashes: lines of 1,500 shingles with 75% and with 30% in common."""
    draw = np.random.default_rng(5)
    for common, similar in ((1286, True), (692, False)):
        own = draw.integers(0, 1 << 48, 3000 - common, dtype=np.uint64)
        x, y = (line_dedup.bitmaps(np.zeros(1500, np.int64), np.sort(part), 1)[0] for part in (own[:1500], own[-1500:]))
        assert (np.bitwise_count(x ^ y).sum() <= 121) == similar


def test_written_stages_leave_no_shuffle_files(spark, tmp_path):
    from keelson.llm.staging import Stage

    tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    before = tracker.shuffleStatuses().size()
    written = Stage(spark, "test").write(spark.range(1000).repartition(3, "id"), "rows")
    assert written.count() == 1000 and tracker.shuffleStatuses().size() <= before + 1  # the count's own


@pytest.mark.parametrize("size", [8, 32, 400])
def test_lines_at_the_threshold_share_a_band(size):
    """Made-up hashes: pairs of sets with exactly 75% in common, small and large."""
    draw, met = np.random.default_rng(size), 0
    for _ in range(1000):
        own = draw.integers(0, 1 << 48, size, dtype=np.uint64)
        a, b = np.sort(own[:size - size // 8]), np.sort(own[size // 8:])
        x, y = (line_dedup.signatures(np.zeros(len(s), np.int64), s, 1)[0] for s in (a, b))
        met += bool((x == y).any())
    assert met >= 985
