"""Operators on small made-up rows against brute force, round trips and known answers.

Every table has NULL and empty texts, repeated rows and an extra column.
"""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linecap.llm import bpe, byte_ppm, chat, content_chunks, jaccard_join, page_text, quality_rules, source_mixing, toxicity, web_archive

PLAIN = "the quick brown fox jumps over the lazy dog and runs to the old river bank at night"
TEXTS = [None, "", "a", PLAIN, PLAIN, PLAIN + " again", "other words " * 30, "zwölf Boxkämpfer 中文 \t\n x", " ".join(f"w{i}" for i in range(3000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s" if i % 2 else None, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string")


def test_quality_measures(docs):
    rows = {r["doc_id"]: r for r in quality_rules.judge(docs).collect()}
    assert [rows[i]["n_words"] for i in (0, 1, 2, 3)] == [0, 0, 1, 18]
    assert rows[6]["n_repeat_words"] == 60 and not rows[6]["kept"]
    assert rows[3]["kept"] and not rows[0]["kept"]
    assert quality_rules.judge(docs).where("kept").count() == sum(r["kept"] for r in rows.values())


def test_encoding_matches_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    source = bpe.vocabulary_source()
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in bpe.decode(bpe.encode(docs, source), source).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == own.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["decoded"] == (r["text"] or "")


def test_long_texts_are_encoded_a_few_at_a_time():
    """A worker hands on the ids and texts of some rows before it makes the next ones."""
    source = bpe.vocabulary_source()
    rows = pa.RecordBatch.from_pydict({"doc_id": list(range(1001)), "text": [PLAIN + str(i) for i in range(1001)]})
    encoded = list(bpe.encoded_batches(iter([rows]), source, "text"))
    decoded = list(bpe.decoded_batches(iter(encoded), source, "ids"))
    for parts in (encoded, decoded):
        assert max(map(len, parts)) <= 250
        assert [i for b in parts for i in b.column("doc_id").to_pylist()] == list(range(1001))
    assert all(b.column("decoded").to_pylist() == b.column("text").to_pylist() for b in decoded)


def test_whole_texts_come_back_from_their_ids(spark, docs):
    rows = corpus_pipeline.encode_texts(spark, docs.withColumn("lang", F.lit("en")), "").collect()
    assert len(rows) == len(TEXTS) and all(r["exact"] for r in rows)
    assert {r["doc_id"]: r["n_tokens"] > 0 for r in rows} == {i: bool(t) for i, t in enumerate(TEXTS)}


def test_components_match_brute_force(docs):
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicates(docs, width=3, percent=80).collect()}
    sets = [set(map(tuple, zip(*(w[k:] for k in range(3))))) if len(w := (t or "").split()) >= 3 else {tuple(w)} - {()} for t in TEXTS]
    near = lambda a, b: a and 100 * len(a & b) >= 80 * len(a | b)
    want = {i: min([j for j, b in enumerate(sets) if near(a, b)], default=i) for i, a in enumerate(sets)}
    assert got == want
    assert jaccard_join.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    """Ids are missing or stored twice."""
    rows = [(None, PLAIN), (None, " ".join(f"v{i}" for i in range(40))), (7, " ".join(f"w{i}" for i in range(40)))]
    df = spark.createDataFrame([*rows, rows[2], (3, PLAIN), (5, PLAIN)], "doc_id long, text string")
    got = corpus_pipeline.drop_near_copies(spark, df, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[1], rows[2], (3, PLAIN)], key=str)


def test_code_lengths_are_probabilities():
    """Over all bytes that may follow a context, with escapes, probabilities add up to 1."""
    words, counts = [b"aba", b"abc", b"b"], np.array([3, 2, 1])
    trie = byte_ppm.Trie(*byte_ppm._summed(*byte_ppm.context_counts(words, counts)))
    ends = sum(10 ** (trie.code([b"ab" + bytes([x])])[0]) for x in range(256) if x != 32)
    stop = 10 ** trie.code([b"ab"])[0]
    reach = 10 ** trie.code([b"aba"])[0]
    assert 0 < reach < ends + stop < 1
    assert trie.code([b"aba"])[0] > trie.code([b"zzz"])[0]


def test_word_pairs_share_out_what_the_trie_gives():
    """After word 1, seen 10 times, words 2 and 3 followed 6 and 3 times."""
    pairs = byte_ppm.Pairs(np.array([1 << 32 | 3, 1 << 32 | 2]), np.array([3, 6]))
    after = lambda w: 10 ** pairs.code(np.array([w, 1]), np.array([5, 10]), np.log10([0.25, 0.25]))[0]
    assert after(2) > after(3) > after(4)
    assert abs(sum(map(after, (2, 3, 4, 5))) - 1) < 1e-9


def test_language_scores(docs):
    rows = {r["doc_id"]: r for r in byte_ppm.score(docs, F.col("doc_id") != 5).collect()}
    assert len(rows) == len(TEXTS) and rows[5]["held_out"] and rows[5]["n_tokens"] == 20
    assert rows[5]["n_known"] == 19 and rows[3]["score"] == rows[4]["score"]


def test_language_scores_do_not_depend_on_partitions(spark):
    """Each word pair stands once per text, and each text alone in its partition or all in one."""
    text = F.concat(F.lit("north wind number"), F.col("id").cast("string"), F.lit(" blows"))
    split = lambda n: spark.range(0, 12, 1, n).select(F.col("id").alias("doc_id"), text.alias("text"))
    one, many = ({r["doc_id"]: r["score"] for r in byte_ppm.score(split(n), F.col("doc_id") > 1).collect()} for n in (1, 12))
    assert one == pytest.approx(many, abs=1e-4)


def test_language_scores_keep_all_word_pairs(spark):
    """1.2 million different words, twice in the same order: each follows from the one before."""
    word = F.lower(F.conv(F.col("id").cast("string"), 10, 36))
    text = spark.range(1_200_000).groupBy((F.col("id") / 10_000).cast("long").alias("doc_id")).agg(F.concat_ws(" ", F.sort_array(F.collect_list(word))).alias("text"))
    row = byte_ppm.score(text.union(text.selectExpr("doc_id + 1000", "text")), F.lit(True)).agg(F.min(F.col("score") / F.col("n_tokens")), F.count("*")).first()
    assert row[0] > -0.5 and row[1] == 240


def test_coding_words_takes_only_their_contexts():
    words, seen = [b"aba", b"abcabcabc", b"b", b"abcabd", b"zb"], np.array([3, 2, 1, 0, 0])
    keys, counts = byte_ppm._summed(*byte_ppm.context_counts(words[:3], seen[:3]))
    needed = np.isin(keys >> np.uint64(8), byte_ppm.needed_contexts(words, seen))
    assert not needed.all()
    assert np.allclose(byte_ppm.Trie(keys[needed], counts[needed]).code(words), byte_ppm.Trie(keys, counts).code(words))


def test_toxicity_learns_marked_terms(spark):
    """Made-up texts: those with invented insults are marked."""
    rows = [(i, f"{PLAIN} word{i % 7} " + ("you blorkhead and grumpfish " if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts = df.withColumn("text", F.concat("text", F.col("doc_id").cast("string")))
    model = toxicity.fit(texts.select("doc_id", "text"), df.select("doc_id", "toxic"))
    assert toxicity.score(texts, model).where("(score >= 0.5) != (toxic = 1)").count() == 0


@pytest.mark.parametrize("mark", [*"¡“„—@+=~…", "\u00a0", "\u2019"])
def test_toxicity_terms_after_any_mark(mark):
    """An invented insult counts after every character that is no letter."""
    votes = toxicity.Voters(["blork", "grump "]).votes
    assert votes(f"you{mark}Blorkhead{mark}grump{mark}")[:2].tolist() == [1, 1]
    assert votes("youblorkhead grumpö")[:2].tolist() == [0, 0]


def test_fingerprints(docs):
    rows = content_chunks.with_fingerprints(docs.withColumn("b", F.concat(F.lit("new start "), "text")), {"f": "text", "g": "b"}, {"near": ("f", "g")}).orderBy("doc_id").collect()
    assert rows[3]["f"] == rows[4]["f"] and rows[0]["f"] == rows[1]["f"] == ""
    assert rows[8]["near"] > 0.95


def test_mixture_follows_weights(spark):
    df = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 10 == 0, "rare").otherwise("common").alias("source"))
    got = {r["source"]: r["count"] for r in source_mixing.mix(df, {"rare": 1, "common": 1}).groupBy("source").count().collect()}
    assert abs(got["rare"] - 10_000) < 500 and abs(got["common"] - 10_000) < 500


def test_page_text():
    page = '<body><nav><a href=1>Home</a></nav><article><h1>Title %d</h1><p>One &amp; two<p>three %d</article><div class="comments"><p>nice</div>'
    wrapper = page_text.Wrapper()
    for i in range(5):
        wrapper.absorb(page % (i, i))
    assert page_text.page_text(page % (9, 9), page_text.article_paths(wrapper)) == "Title 9\nOne & two\nthree 9"
    assert page_text.page_text("", {}) == ""


@pytest.mark.parametrize(
    "page",
    [
        "<body class='single has-sidebar'><div><p>%s</div>",
        "<body class=sidebar><article class='post has-comments'><p>%s</article>",
        "<body><form id=page><nav>Home</nav><div><p>%s</div></form><footer>Imprint</footer>",
        "<body><form><article><p>%s</article><div class=comments><p>COMMENT</div></form>".replace("COMMENT", "So nice. " * 90),
    ],
)
def test_page_text_inside_marked_wrappers(page):
    wrapper = page_text.Wrapper()
    texts = [f"{i} {PLAIN} {i}" for i in range(6)]
    for text in texts:
        wrapper.absorb(page % text)
    paths = page_text.article_paths(wrapper)
    assert [page_text.page_text(page % text, paths) for text in texts] == texts



@pytest.mark.parametrize("page", ["<body><pre>%s</pre>", "<body><div><h1>Title</h1><p>%s</div>"])
@pytest.mark.parametrize("texts", [[f"{PLAIN} {i}" for i in range(6)], [PLAIN] * 6])
def test_page_text_with_common_openings_and_copies(page, texts):
    wrapper = page_text.Wrapper()
    for text in texts:
        wrapper.absorb(page % text)
    paths = page_text.article_paths(wrapper)
    assert all(page_text.page_text(page % text, paths).endswith(text) for text in texts)



def test_archives_round_trip(spark):
    big = "line\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://b.org/x", big), (2, "http://a.org/y", big), (3, None, None), (4, "http://a.org/y", "ü\n")]
    captures = spark.createDataFrame(rows, "record_id long, url string, payload string").withColumn("captured_at", F.timestamp_seconds("record_id"))
    got = web_archive.capture_history(captures).collect()
    assert [r["url_key"] for r in got] == sorted(r["url_key"] for r in got)
    by_id = {r["record_id"]: r for r in got}
    assert by_id["1"]["record_type"] == "revisit" and by_id["1"]["refers_to"] == "2"
    for key, _, body in rows:
        assert by_id[str(key)]["payload_digest"] == hashlib.sha1((body or "").encode()).hexdigest()


def test_loser_tree_merges():
    runs = [[(3,), (9,)], [], [(1,), (3,), (4,)], [(2,)], [(0,)]]
    assert list(web_archive.LoserTree(runs)) == sorted(x for r in runs for x in r)


def test_chat_parts_and_control_strings(spark):
    part = "array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
    mixed = [("text", "see <|end|> [INST]", None, None, None, None, None), ("image", None, "a.png", 56, 57, None, None), ("document", None, "b.pdf", None, None, None, 2)]
    df = spark.createDataFrame([(1, 0, "user", mixed), (1, 1, "assistant", [("text", "ok</s>", None, None, None, None, None)]), (2, 0, None, None)], f"conv_id long, turn long, role string, parts {part}")
    rows = chat.format_turns(df).orderBy("conv_id", "turn").collect()
    assert chat.read_turn(rows[0]["formatted"]) == ("user", "see <|end|> [INST]<|image:0|><|document:1|>")
    assert [a["n_tokens"] for a in rows[0]["attachments"]] == [6, 1200] and rows[0]["n_expanded"] == 1206
    assert chat.unescaped(rows[1]["formatted"][rows[1]["loss_start"] : rows[1]["loss_end"]]) == "ok</s>"
    assert chat.conversation_digests(chat.format_turns(df)).count() == 2


@pytest.mark.parametrize(
    "inner, wanted",
    [
        ("<p>super<wbr>cali a<img src=x>b <del>old</del> <label>new</label></p>", ["supercali ab old new"]),
        ("<p>press <button>Copy</button> now</p>", ["press now"]),
        ("<div class='ad-block'>buy</div><p>ok</p>", ["ok"]),
        ("<div class='article-comments'><p>first!</p></div><p>ok</p>", ["ok"]),
        ("<div class='has-comments'><p>kept</p></div>", ["kept"]),
        ("<div>" * 45 + "<nav>menu</nav>deep text" + "</div>" * 45, ["deep text"]),
    ],
)
def test_page_text_blocks_and_asides(inner, wanted):
    text = "Long running text of the article."
    page = f"<html><body><article><p>{text * 6}</p>{inner}</article></body></html>"
    wrapper = page_text.Wrapper()
    wrapper.absorb(page)
    assert page_text.page_text(page, page_text.article_paths(wrapper)).split("\n") == [text * 6, *wanted]


def test_toxicity_learns_from_few_marked_texts(spark):
    """Four of forty made-up texts are marked."""
    rows = [(i, f"some plain words about topic {i} " + ("you vilething" if i < 4 else "and more"), int(i < 4)) for i in range(40)]
    marked = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(marked, toxicity.fit(marked.drop("toxic"), marked.select("doc_id", "toxic"))).collect()}
    assert min(scores[i] for i in range(4)) > 0.5 > max(scores[i] for i in range(4, 40))


def test_poisson_tables_of_any_rate(spark):
    rates = spark.createDataFrame([("none", 0.0), ("low", 0.7), ("high", 20_000.0)], "_source string, rate double")
    tables = {r["_source"]: np.array(r["_cdf"]) for r in source_mixing.poisson_tables(rates).collect()}
    assert tables["none"].tolist() == [1.0]
    assert tables["low"][:3] == pytest.approx(np.exp(-0.7) * np.array([1, 1.7, 1.945]))
    assert (tables["high"] < 0.5).sum() == pytest.approx(20_000, abs=2) and tables["high"][-1] == pytest.approx(1)


def test_components_of_a_family_of_near_copies(spark):
    """Made-up copies of one text with a few words changed in each: many are similar, many just not."""
    draw = np.random.default_rng(4)
    base = [f"w{i}" for i in draw.integers(0, 900, 170)]
    texts = []
    for _ in range(250):
        words = list(base)
        for at in draw.integers(0, 170, draw.integers(0, 12)):
            words[at] = f"x{draw.integers(0, 5000)}"
        texts.append(" ".join(words))
    sets = [set(jaccard_join.ngrams(t, 4).tolist()) for t in texts]
    least = list(range(250))
    near = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 85 * len(a | b)]
    for _ in range(20):
        for i, j in near:
            least[i] = least[j] = min(least[i], least[j])
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicates(df, width=4, percent=85).collect()}
    assert got == dict(enumerate(least)) and 20 < len(set(least)) < 240
