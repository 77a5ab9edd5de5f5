import random

import pytest

from feedcast.llm.html_text import extract_text, main_text

# Made-up sentences that read like prose.
PROSE = "The history of the town is told by the people who lived in it and wrote about it for years."
MORE = "Most of the records were lost in a fire, but some of them are kept in the archive."
POLISH = "Historia miasta znana jest dzięki mieszkańcom, którzy przez lata spisywali swoje wspomnienia."
LINKS = "<p><a href=1>Read more</a></p>"


@pytest.mark.parametrize("page, text", [
    (f"<body><nav><a href=x>Home</a></nav><div class=\"ad\">{MORE}</div><article><h1>The town</h1><p>{PROSE}<p><b>Short.<br><p>{MORE}"
     f"</article><footer>&copy; {MORE}</footer>", f"The town {PROSE} Short. {MORE}"),
    (f"<article><p>a&amp;b &lt;i&gt;\n\n c&nbsp;d<script>var t='</p>';</script><!-- {PROSE} --></p><p>x | y</p></article>", "a&b <i> c d x | y"),
    (f"<div id='top-menu'>{PROSE}</div><h2>Past</h2><p>{PROSE}</p><ul><li><a href=1>One page</a><li><a href=2>Other page</a></ul>", f"Past {PROSE}"),
    (f"<main><article><header><h1>Title</h1></header><p>{PROSE}</p></article><section class='comments'><article class='comment'><p>{MORE}</p>"
     f"</article></section></main><aside>{MORE}</aside>", f"Title {PROSE}"),
    (f"<article><p title=\"a>b\">{PROSE}</p><div class='cookie-notice'><div>{MORE}</div></div><form>{MORE}</form><p>End of it", f"{PROSE} End of it"),
    (f"<article><p>{PROSE}<p>cut &am", f"{PROSE} cut &am"),
    (f"<article>{PROSE}<p clas", PROSE),
    ("", ""), (None, ""), ("<style>p{}</style>", ""), ("plain", ""), ("<" * 2000, ""),
])
def test_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page, text", [
    (f"<article><p>{POLISH}</p>{LINKS}<p>{POLISH}</p></article>", f"{POLISH} Read more {POLISH}"),
    (f"<main><p>One line.</p>{LINKS}<p>1 | 2</p><nav>Home</nav></main>", "One line. Read more 1 | 2"),
    (f"<h1>Miasto</h1><p>{POLISH}</p>{LINKS}", f"Miasto {POLISH}"),
    ("<p>这座城市的历史由生活在其中的人们讲述，他们多年来一直在书写它。</p>" + LINKS, "这座城市的历史由生活在其中的人们讲述，他们多年来一直在书写它。"),
    (LINKS + "<p>Short lines make a poem.</p>" * 5 + LINKS, " ".join(["Short lines make a poem."] * 5)),
])
def test_articles_in_other_languages_or_short_paragraphs_are_whole(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page, text", [
    (f"<div class='content has-sidebar'><p>{PROSE}</p></div>", PROSE),
    (f"<section class='with-banner'><p>{PROSE}</p></section>", PROSE),
    (f"<section id='social-history'><h2>Past</h2><p>{PROSE}</p></section>", f"Past {PROSE}"),
    (f"<form action=x><input name=q><article><h1>Past</h1><p>{PROSE}</p></article></form>", f"Past {PROSE}"),
    (f"<article><h2 id='related-work'>Related work</h2><p>{PROSE} <span class='notice'>Mind</span> it.</p></article>",
     f"Related work {PROSE} Mind it."),
    (f"<div class='sidebar'>{f'<p>{PROSE}</p>' * 9}</div><div class='comment-list'>{f'<p>{MORE}</p>' * 9}</div>", " ".join([PROSE] * 9)),
    (f"<article class='teaser'><p>Next: the mill.</p></article><div><p>{PROSE}</p><p>{MORE}</p></div>", f"{PROSE} {MORE}"),
])
def test_names_are_only_evidence(page, text):
    assert main_text(page) == text


def plain_text(parts):
    """The two passes written out for pages of paragraphs without names: (text, is a link, in the article)."""
    long = lambda text: len(text) >= 70
    framed = [p for p in parts if p[2]]
    framed = framed if sum(len(p[0]) for p in framed) >= sum(len(p[0]) for p in parts if not p[2] and not p[1] and long(p[0])) else []
    rows = framed or parts
    first = [(None if framed else False) if link else True if long(text) else None for text, link, _ in rows]
    if True not in first and not framed:
        together = " ".join(row[0] for row, good in zip(rows, first) if good is None)
        return together if sum(map(str.isalpha, together)) >= 70 else ""
    kept = []
    for i, row in enumerate(rows):
        near = sorted((abs(i - j), -j, good) for j, good in enumerate(first) if good is not None and rows[j][2] == row[2])
        if near[0][2] if near else bool(framed):
            kept.append(row[0])
    return " ".join(kept)


def test_both_passes_match_a_plain_version():
    rng = random.Random(9)
    for _ in range(3000):
        pool = [(PROSE, False), (MORE, False), ("Short.", False), ("A link", True), ("1 | 2", False), (POLISH, False)]
        parts = [(*rng.choice(pool), False) for _ in range(rng.randrange(5))] + [(*rng.choice(pool), True) for _ in range(rng.randrange(6))]
        mark = lambda rows: "".join(f"<p><a href=x>{text}</a></p>" if link else f"<p>{text}</p>" for text, link, _ in rows)
        page = mark([p for p in parts if not p[2]]) + "<article>" + mark([p for p in parts if p[2]]) + "</article>"
        assert main_text(page) == plain_text(parts), page


def test_table_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, "u", f"<p>{PROSE}</p>", 5), (1, None, None, 6)], "page_id long, url string, html string, text int")
    got = [tuple(r) for r in extract_text(pages).sort("url").collect()]
    assert got == [(1, None, "", 0), (1, "u", PROSE, len(PROSE))]
    assert extract_text(pages.limit(0)).count() == 0
