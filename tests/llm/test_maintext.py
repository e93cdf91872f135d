"""Main text of made-up pages of several layouts, none of which the tree was fitted to."""

import random

from qpulse.llm.maintext import classify, default_tree, extract_main_text, labelled_blocks, main_text

LAYOUTS = {
    "article": "<header><a href=/>Site</a> <p>Your daily paper</p></header><nav>{menu}</nav><article><header>{title}</header>{body}"
    "<aside><p>{noise}</p></aside></article><section id='comments'><p>{noise}</p><div class='comment'>{noise}</div></section>",
    "named": "<div class='top-nav'>{menu}</div><div id=cookie-notice>{noise}</div><div class='has-sidebar'><div class='sidebar-left'><p>{noise}</div>"
    "<div>{title}{body}</div></div><form action=/s><p>{noise}</p><input name=q></form><div class='site-footer'>{noise}</div>",
    "bare": "<table><tr><td>{menu}</td><td>{title}{body}<ul>{menu}</ul></td></tr></table>",
    "form": "<form id=page><div role=navigation>{menu}</div><div><main>{title}{body}</main></div><div hidden>{noise}</div></form>",
}


def _page(rng, layout):
    words = lambda n: " ".join("".join(rng.choices("abcdefghé", k=rng.randint(2, 9))) for _ in range(n))
    title, blocks = words(6), [words(rng.choice([28, 45, 90])) for _ in range(5)]
    blocks[2] = words(7)
    body = "".join(f"<p>{b.replace(' ', chr(10) + ' ', 3).replace(' ', ' <i>', 1).replace(' ', '</i>&nbsp;', 1)}" for b in blocks)
    menu = "".join(f"<li><a href='/{i}?x=1&amp;y>0'>{words(2)}</a>" for i in range(6))
    parts = {"menu": menu, "title": f"<h1>{title}</h1>", "body": body, "noise": words(25)}
    html = f"<!DOCTYPE html><head><title>{title}</title><script>if (a<b) x='</p><p>no'</script></head><body>{LAYOUTS[layout].format(**parts)}"
    return html, "\n\n".join([title, *blocks])


def test_articles_are_found_whole_in_layouts_the_tree_has_not_seen():
    rng = random.Random(6)
    for layout in LAYOUTS:
        for _ in range(20):
            html, text = _page(rng, layout)
            assert main_text(html, default_tree()) == text, layout


def test_the_tree_agrees_with_its_labelled_blocks():
    features, labels = labelled_blocks()
    assert (classify(default_tree(), features) == labels).mean() > 0.97


def test_odd_pages(spark):
    long = "word " * 400_000
    rows = [
        (1, None, None), (1, None, None), (2, "", ""), (3, "<nav><a>Home</a></nav>", ""), (None, "plain &lt;b&gt; text &amp;amp; more", "plain <b> text &amp; more"),
        (4, f"<p>{long}</p>", long.strip()), (5, "<p>a < b and <b>c</b>d<!-- <p>gone --></p><p unfinished", "a < b and cd"),
        (6, "<p <p <p " * 20_000, ""), (7, "<div>" * 20_000 + "deep" + "</nav>" * 20_000, "deep"), (8, "<script>never closed <p>x</p>", ""),
    ]
    pages = spark.createDataFrame([(i, h, "u", "mine") for i, h, _ in rows], "page_id long, html string, url string, text string")
    got = extract_main_text(pages).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in got] == [(i, t or "", len(t or "")) for i, _, t in rows]
    assert extract_main_text(pages.limit(0)).count() == 0
