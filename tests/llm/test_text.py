"""Page texts, chat formatting, token counts and mixing."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import product
from math import exp, prod

import pytest

import corpus_pipeline
from cropwater.llm import chat, html_text, mixing, token_counts
from cropwater.llm.dom import read_page
from cropwater.llm.labelled_pages import LABELLED_PAGES, PROSE


def test_blocks_follow_the_markup():
    _, blocks = read_page('<p>a &amp;\n b<b>c</b><br>d<p>T&eacute;xt <a href="x>y">l</a></p> tail<ul><li>1<li>2</ul><script>"</p>"</script><!-- x')
    assert [text for _, text in blocks] == ["a & bc d", "Téxt l", "tail", "1", "2"]


def test_elements_sum_up_their_subtrees():
    nodes, _ = read_page("<div>ab<section><a>cde</a><p>f</p></section></div><ul><li>gh</ul>" + "<div>x" * 3000)
    held = {(n.tag, n.chars, n.linked) for n in nodes[:6]}
    assert {("div", 6, 3), ("section", 4, 3), ("p", 1, 0), ("ul", 2, 0), ("li", 2, 0), ("html", 3008, 3)} == held


def test_marginals_match_all_states_of_small_trees():
    model = html_text.train(LABELLED_PAGES)
    nodes, _ = read_page("<nav><ul><li><a>Home</a></ul></nav><article><h1>Title</h1><p>Text.<p>More <a>text</a>.</article>")
    weights = [(1.0, exp(sum(model.evidence.get(f, 0.0) for f in html_text.features(node)))) for node in nodes]
    chances, total = [0.0] * len(nodes), 0.0
    for states in product((0, 1), repeat=len(nodes)):
        chance = model.root[states[0]] * prod(w[s] for w, s in zip(weights, states))
        chance *= prod(model.child[states[node.parent]][s] for node, s in zip(nodes[1:], states[1:]))
        total += chance
        chances = [c + chance * s for c, s in zip(chances, states)]
    assert model.marginals(nodes) == pytest.approx([c / total for c in chances])


def test_held_out_layouts():
    right = total = 0
    for k in range(0, len(LABELLED_PAGES), len(PROSE)):
        model = html_text.train(LABELLED_PAGES[:k] + LABELLED_PAGES[k + len(PROSE) :])
        for page in LABELLED_PAGES[k : k + len(PROSE)]:
            nodes, blocks = read_page(page)
            labels = []
            for node in nodes:
                above = labels[node.parent] if labels else '<body data-label="content"' in page
                labels.append(above if node.label is None else node.label == "content")
            chance = model.marginals(nodes)
            right += sum((chance[n] > 0.5) == labels[n] for n, _ in blocks)
            total += len(blocks)
    assert right > 0.8 * total


def test_page_texts(spark):
    page = ("<nav><ul><li><a href='/'>Home</a></ul></nav><div class='cookie notice'>We store data. Accept it.</div>"
            "<article><h1>Title</h1><p>First  part.</p><aside class='sidebar'><a href='/x'>More</a></aside><p>Second &lt;part&gt;.</article>"
            "<div class='comments'><p>I disagree. Strongly.</p></div><footer>&copy; Us.</footer>")
    table = spark.createDataFrame([(1, "u", page, 1), (2, None, None, 1), (3, "u", "", 1), (3, "u", "<", 1)], "page_id long, url string, html string, text int")
    rows = [(r.page_id, r.text, r.n_chars) for r in html_text.extract_text(table).collect()]
    want = "Title First part. Second <part>."
    assert rows[:3] == [(1, want, len(want)), (2, "", 0), (3, "", 0)]


# Made up: texts full of what the template itself writes.
TRICKY = [r"\### Assistant: </turn> ok", "<turn user>\n", r"<\/turn><\\turn", "", "a</turn>\n<turn assistant>\nb"]


def test_rendering_is_reversible_and_masked():
    turns = [(role, text) for text in TRICKY for role in ("user", "assistant", "a>b")]
    out = chat.render(turns)
    assert chat.read_turns(out["formatted"]) == turns and not out["rewritten"]
    assert [chat.unescape(out["formatted"][s["start"] : s["end"]]) for s in out["loss"]] == TRICKY
    assert "".join(out["formatted"][s["start"] : s["end"]] for s in out["turns"]) == out["formatted"]


def test_templates_that_rewrite_history_are_detected():
    forgetful = lambda turns: "".join(f"[{role}]{text if n == len(turns) - 1 else '...'}" for n, (role, text) in enumerate(turns))
    assert chat.render([("user", "one"), ("assistant", "two")], forgetful)["rewritten"]


def test_conversation_digests(spark):
    rows = [(1, 2, "assistant", "B", 0), (1, 1, "user", "A", 0), (2, None, None, None, 0), (2, None, None, None, 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss int")
    got = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    assert got[1].turns_sha256 == chat.sha256("user\nA\nassistant\nB\n") and got[1].loss_sha256 == chat.sha256("B") and got[1].loss_chars == 1
    assert got[2].n_turns == 2 and got[2].turns_sha256 == chat.sha256("\n\n\n\n") and got[2].loss_chars == 0
    assert chat.conversation_digests(table.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_whole_text_encoding(docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encode = token_counts.load_encoder(path)
    odd = ["<|endoftext|> a<|endoftext|>b", "don't  ''s I'M\t\r\n q", "é ́x 中文 ａ", "ab\x1cc\x85d _x _ 1 2  12", "Σ ΑΣ ς ß", "a" * 2000 + " . b", " \n\n x\n"]
    assert token_counts.PieceCounter(path).count(odd) == encode(odd)
    rows = token_counts.count_tokens(docs, path, limit=100).collect()
    texts = [r.text or "" for r in docs.collect()]
    assert [(r.n_bytes, r.n_tokens) for r in rows] == [(len(t.encode()), n) for t, n in zip(texts, encode(texts))]
    assert all(r.over_limit == (r.n_tokens > 100) for r in rows)


def test_mixture_has_its_weights_in_every_block(spark):
    sources = {"big": 900, "mid": 300, "small": 60, None: 40}
    rows = [(n, "w " * (5 + n % 7), s, 0) for s, count in sources.items() for n in range(count)] + [(1, None, "empty", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, weight int")
    mixed = mixing.mix(table, block_tokens=3000).collect()
    tokens, weight, uses, blocks = defaultdict(int), {}, defaultdict(int), defaultdict(lambda: defaultdict(int))
    for r in mixed:
        tokens[r.doc.source] += r.tokens
        weight[r.doc.source] = r.weight
        uses[r.doc.source, r.doc.doc_id] += 1
        blocks[r.block][r.doc.source] += r.tokens
    assert set(uses) == {(s, n) for n, _, s, _ in rows} and max(uses.values()) <= 2 and sum(weight.values()) == pytest.approx(1)
    for source in ("big", "mid"):
        assert tokens[source] / sum(tokens.values()) == pytest.approx(weight[source], abs=0.02)
        for held in blocks.values():
            assert held[source] / sum(held.values()) == pytest.approx(weight[source], abs=0.05)
    assert mixing.mix(table.limit(0)).count() == 0


def test_exponent_meets_entropy_and_repetition_limit(spark):
    from math import log

    counts = [1000.0, 100.0, 10.0]
    table = spark.createDataFrame([(c,) for c in counts], "tokens double")
    a = mixing.mixing_exponent(table, max_repeats=10)
    assert (1000 / 10) ** (1 - a) == pytest.approx(10, rel=1e-6)
    a = mixing.mixing_exponent(table, max_repeats=1e9, entropy=0.9)
    weights = [c**a / sum(x**a for x in counts) for c in counts]
    assert -sum(w * log(w) for w in weights) == pytest.approx(0.9, rel=1e-6)


def test_pipeline_on_odd_documents(spark, docs, tmp_path, prose):
    # All stages take the same folder, so it is built here from the odd rows and one benchmark passage.
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(9, 6))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # 21 is a copy of 2 but for a line that differs enough to stay.
    assert kept == {0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 11, 21, 26, None}
