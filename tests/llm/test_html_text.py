"""Tests for main-text extraction, using synthetic pages, some deliberately malformed."""

import html
import random
import re
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest

from brimline.llm import queries
from brimline.llm.html_blocks import parse_page
from brimline.llm.html_text import BlockRules, extract_main_text
from brimline.llm.stop_words import STOP_WORDS
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import collect_by_key, data_dir

FIRST, SECOND, OTHER = (generate_text(seed, 60) for seed in range(3))
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a></ul>"
TEASER = f"<article><h3><a href=/n>Next</a></h3><p>{OTHER}</article>"
KEYWORDS = " | ".join(["kalomi"] * 30)
RUSSIAN = " ".join(["Утром шёл дождь, и река поднялась."] * 8)
CHINESE = "今天早上下了很大的雨，河水上涨了很多。" * 2

PAGES = {
    "bare page: short blocks inherit from their neighbours": (
        f"<div>Log in</div>{LINKS}<h1>Title</h1><p>{FIRST}<p>Said so<p>{SECOND}<p>The end."
        f"<div>Print</div>{LINKS}<div>Stray</div><div>© 2020 Some Firm.</div>",
        ["Title", FIRST, "Said so", SECOND, "The end."],
    ),
    "bare page: few stop words": (f"<p>{FIRST}</p>{LINKS}<p>{KEYWORDS}</p>", [FIRST]),
    "bare page: a middling block needs a good neighbour": (
        f"<p>{OTHER[:100]}x</p>{LINKS}<p>{FIRST}</p><p>{SECOND[:100]}x</p>",
        [FIRST, f"{SECOND[:100]}x"],
    ),
    "the frame goes however well it reads": (
        f"<header><p>{OTHER}</header><div id=cookieNotice>{OTHER}</div><main><article>"
        f"<header><h1><a href=/>Title</a></h1><p>By someone</header><p>{FIRST}</p>"
        f"<div class='ad-slot'>{OTHER}</div><p>Short</p><aside>{OTHER}</aside><p>{KEYWORDS}</p>"
        f"<form><p>{OTHER}</form><section class=comments><article>{OTHER}</article></section>"
        f"</article></main><div>{OTHER}</div><footer>{OTHER}</footer>",
        ["Title", FIRST, "Short", KEYWORDS],
    ),
    "a list of links in an article goes with its heading": (
        f"<article><p>{FIRST}</p><p>{KEYWORDS}</p><h3>Read on</h3>{LINKS}</article>",
        [FIRST, KEYWORDS],
    ),
    "references, white space, breaks and inline markup": (
        "<article><p> a&amp;b&nbsp;&#233;&#x41; \n &lt;p&gt; in<b>line</b><br>c "
        "<button>Like</button><br><br>1 < 2 <a href='x>y'>link</a> and more<p hidden>no</article>",
        ["a&b éA <p> inline c", "1 < 2 link and more"],
    ),
    "scripts, styles and comments": (
        "<title>T</title><style>p{}</style><ARTICLE><script>'</p><p>x'</SCRIPT><!-- <p>y -->"
        "<![odd[ z ]]><p>kept<script>never closed",
        ["kept"],
    ),
    "a wrapper that is named after the sidebar": (
        f"<body class=sidebar><div class=sidebar-wrap><main>{FIRST}</main><div>{OTHER}</div></div>",
        [FIRST],
    ),
    "a form around the whole page": (
        f"<form><div id=sidebar-left><h1>Title</h1><p>{FIRST}<div class=comment>{OTHER}",
        ["Title", FIRST],
    ),
    "a state in the class of an article below its title": (
        f"<h1>Title</h1><article class='post comments-open'><p>{FIRST}<p>Short</article>{LINKS}",
        ["Title", FIRST, "Short"],
    ),
    "sections whose topics sound like furniture": (
        f"<article><p>{FIRST}<section id=related-work><h2 id=related>Related work</h2><p>{SECOND}"
        "</section><section id=binary-search><h2>Search</h2><p>It halves.</section>"
        f"<section id=cookies><p>{OTHER}</section><div class=x-share-row>Tell a friend</div>",
        [FIRST, "Related work", SECOND, "Search", "It halves.", OTHER],
    ),
    "the containers of a page builder": (
        "<article><h1>Title</h1><div class=elementor-widget-container><h2>Part</h2></div>"
        f"<div class=elementor-widget-container><p>{FIRST}<ul><li>Item</ul></div></article>",
        ["Title", "Part", FIRST, "Item"],
    ),
    "a post in a widget": (
        f"<div class='widget Blog'><h3>Title</h3><p>{FIRST}</div><div class=sidebar>{OTHER}</div>",
        ["Title", FIRST],
    ),
    "the only story of a page, whatever its name": (
        f"<h1>Title</h1><div class=promo><p>{FIRST}</div><div id=comments><p>{OTHER}</div>",
        ["Title", FIRST],
    ),
    "a class in a sentence": (
        f"<p>{FIRST} <span class=alert>do not</span> {SECOND}",
        [f"{FIRST} do not {SECOND}"],
    ),
    "a lead in the article's header": (
        f"<article><header><h1>Title</h1><p>By someone<p>{FIRST}</header><p>{SECOND}</article>",
        ["Title", FIRST, SECOND],
    ),
    "a language without known stop words": (
        f"{LINKS}<div>Вход</div>{LINKS}"
        f"<div><h2>Глава</h2><p>{RUSSIAN}<p>Да<p>{RUSSIAN}</div>{LINKS}",
        ["Глава", RUSSIAN, "Да", RUSSIAN],
    ),
    "a wrapper named after the sidebar that it also holds": (
        f"<div class=content-sidebar-wrap><div><h2>Title</h2><p>{FIRST}<p>{SECOND}</div>"
        f"<div class=sidebar><p>{OTHER}</div></div>{LINKS}<div>{OTHER[:100]}</div>",
        ["Title", FIRST, SECOND],
    ),
    "class words settle ambiguous blocks": (
        f"<div id=cookie-law-info>{OTHER}</div><article><h1>Title</h1><p>{FIRST}"
        f"<div class=ad-inline-300>{OTHER[:100]}</div><p>{SECOND}</article>",
        ["Title", FIRST, SECOND],
    ),
    "comments that only their heading marks": (
        f"<div><h1>Title</h1><p>{FIRST}<h2>Comments</h2><p>{SECOND}</div>"
        f"<div><h3>3 Comments</h3><div><p>{OTHER}</div></div>",
        ["Title", FIRST, "Comments", SECOND],
    ),
    "comments within the article, and a section that only sounds like them": (
        f"<article><h1>Title</h1><p>{FIRST}<section><h2>Responses</h2><p>{SECOND}</section>"
        f"<section><h2>2 thoughts on “Title”</h2><article><p>{OTHER}</article></section>"
        f"<div class=js-comments-app><p>{OTHER}</div></article>",
        ["Title", FIRST, "Responses", SECOND],
    ),
    "a title that sounds like comments": (
        f"<article><h2>5 thoughts on “Hamlet”</h2><p>{FIRST}</article>",
        ["5 thoughts on “Hamlet”", FIRST],
    ),
    "microdata": (
        f"<h1>Title</h1><div class=promo itemprop=articleBody><p>{FIRST}<p>Short</div>"
        f"<div itemprop=comment><p>{OTHER}</div>",
        ["Title", FIRST, "Short"],
    ),
    "teasers beside a titled story": (
        f"{TEASER}<div><h1>Title</h1><p>{FIRST}<p>{SECOND}</div>{TEASER}",
        ["Title", FIRST, SECOND],
    ),
    "linked entries within the story": (
        f"<div><h1>Title</h1><p>{FIRST}<p>{SECOND}</p>{TEASER}</div>",
        ["Title", FIRST, SECOND, "Next", OTHER],
    ),
    "nothing but teasers": (
        f"<h1>Title</h1>{TEASER * 2}",
        ["Title", *["Next", OTHER] * 2],
    ),
    "a title outside main": (
        f"<h1>Title</h1><main><p>{FIRST}</main>",
        ["Title", FIRST],
    ),
    "a story outside main": (
        f"<main>{LINKS}</main><div><h1>Title</h1><p>{FIRST}</div>",
        ["Title", FIRST],
    ),
    "a title and a lead in the page's header": (
        f"<header><h1>Title</h1><p>{FIRST}</header><div><p>{SECOND}</div>",
        ["Title", FIRST, SECOND],
    ),
    "a sentence that is mostly a link": (
        f"<article><p>{FIRST}<p>See <a href=/a>the earlier report</a>.<p>{SECOND}</article>",
        [FIRST, "See the earlier report.", SECOND],
    ),
    "a dense script": (f"{LINKS}<p>{CHINESE}<p>{CHINESE}{LINKS}", [CHINESE, CHINESE]),
    "only short lines": (
        f"{LINKS}<h2>Poem</h2><p>Red<p>Blue{LINKS}",
        ["Poem", "Red", "Blue"],
    ),
    "a menu that is never closed": (
        f"<nav>{LINKS}<h1>Title</h1><p>{FIRST}",
        ["Title", FIRST],
    ),
    "nothing but a notice": (
        f"{LINKS}<div class=cookie-notice>{OTHER[:150]}</div>",
        [],
    ),
    "the target of a link is no link": (
        f"<a name=top><h1>Title</h1><p>{FIRST}</a><p><a id=second>{SECOND}</a>",
        ["Title", FIRST, SECOND],
    ),
    "a page behind an open dialog": (
        f"<div aria-hidden=true><h1>Title<i aria-hidden=true>icon</i></h1><p>{FIRST}"
        f"<div aria-hidden=true>{OTHER}</div></div><div role=dialog>{OTHER}</div>",
        ["Title", FIRST],
    ),
    "folded text stays and invisible text goes": (
        f"<article style='backface-visibility: hidden'><p>{FIRST}<p hidden=until-found>{SECOND}"
        f"<p style='top: 0; visibility: hidden'>{OTHER}<p style='display:none !important'>{OTHER}",
        [FIRST, SECOND],
    ),
    "players and polls": (
        f"<article><p>{FIRST}</p><video><source src=v>Your browser cannot play this.</video>"
        f"<fieldset><legend>Poll</legend><datalist><option>Yes</datalist></fieldset><p>{SECOND}",
        [FIRST, SECOND],
    ),
    "references with thousands of digits": (
        f"<article><p>a&#{'9' * 5000};b&#{'0' * 5000}65;c&#{'0' * 5000};",
        ["a\ufffdbAc\ufffd"],
    ),
    "no markup at all": (FIRST, [FIRST]),
    "nothing but a frame": (f"<nav>{LINKS}</nav></div></p><a", []),
}


@pytest.mark.parametrize("case", PAGES)
def test_block_rules(case):
    page, expected_blocks = PAGES[case]
    assert BlockRules().main_text(page) == "\n\n".join(expected_blocks)


STORY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
STORY_TEXT = f"Title\n\n{FIRST}\n\n{SECOND}"
BOILERPLATE_SNIPPETS = [
    f"<div class=author-bio><h4>About the author</h4><p>{OTHER}</div>",
    f"<div class=sideBar><p>{OTHER}</div>",
    f"<div class=right-rail><p>{OTHER}</div>",
    f"<div class=site-header><p>{OTHER}</div>",
    f"<div role='Navigation menu'>{OTHER}</div>",
    f"<div role=alert>{OTHER}</div>",
    f"<search><p>{OTHER}</search>",
    f"<cookie-banner>{OTHER}</cookie-banner>",
    f"<app-footer><p>{OTHER}<p>Imprint</app-footer>",
    "<ins class=adsbygoogle>Buy now</ins> <span class=ad>And save.</span>",
    "<div><span>- Advertisement -</span></div>",
]
COMMENT_THREADS = [
    f"<h3>3 Comments</h3><h4>Someone</h4><p>{OTHER}</p>",
    f"<h2>Reader comments</h2>{f'<p>{OTHER}</p>' * 9}",
    f"<h2>Comments</h2><div><b>Someone</b> says:</div><p>{OTHER}</p>",
    f"<h2>Kommentare</h2><p>{OTHER}</p><form>Name</form>",
    f"<section><h2>Responses</h2><article><p>{OTHER}</article></section>",
]


@pytest.mark.parametrize(
    "piece", BOILERPLATE_SNIPPETS, ids=lambda snippet: snippet[:24]
)
def test_removes_marked_boilerplate_at_any_position(piece):
    for tag in ("article", "div"):
        article = f"<{tag}>{STORY}</{tag}>"
        interrupted = STORY.replace("</p>", f"</p>{piece}", 1)
        for page in (piece + article, article + piece, f"<{tag}>{interrupted}</{tag}>"):
            assert BlockRules().main_text(page) == STORY_TEXT


@pytest.mark.parametrize("thread", COMMENT_THREADS, ids=lambda thread: thread[:24])
def test_removes_comment_thread_up_to_next_section_even_without_container(thread):
    for tag in ("article", "div"):
        assert BlockRules().main_text(f"<{tag}>{STORY}</{tag}>{thread}") == STORY_TEXT
        page = f"<{tag}>{STORY}{thread}<h2>Update</h2><p>{FIRST}</{tag}>"
        assert BlockRules().main_text(page) == f"{STORY_TEXT}\n\nUpdate\n\n{FIRST}"


def test_removes_unmarked_boilerplate_around_titled_article():
    article = f"<article>{STORY}</article>"
    box = f"<div><h3>About us</h3><p>{OTHER}{LINKS}</div>"
    for page in (
        box + article + box,
        f"<div>{OTHER} <button>Accept</button></div>{LINKS}{article}",
        f"{article}<div>© 2020 {OTHER}</div>",
        f"{article}<h2>Comments</h2><p>{OTHER}",
    ):
        assert BlockRules().main_text(page) == STORY_TEXT


FALSE_POSITIVE_CASES = {
    "a numbered section": f"<article>{STORY}<h2>2 Data</h2><p>x<h2>3 Comments</h2><p>{OTHER}",
    "a count above the story": f"<article><h1>Title</h1><h4>3 Comments</h4><p>{OTHER}",
    "a link to the thread": f"<article>{STORY}<h4><a href=#c>3 Comments</a></h4><p>{OTHER}",
    "a quoted response": f"<article>{STORY}<h2>Responses</h2><p>The mayor said:<p>{OTHER}",
    "a story that goes on": f"<article>{STORY}</article>{LINKS}<div><h2>More</h2><p>{OTHER}",
    "a lead above the title": f"{LINKS}<div><p>{OTHER}</div><article>{STORY}</article>",
    "a lead above a byline": f"<p>{OTHER}<div><a href=/a>Someone</a></div><article>{STORY}",
    "an earlier chapter": f"<div><h1>One</h1><p>{OTHER}{LINKS}</div><div>{STORY}</div>",
    "a paragraph in a named span": f"<article>{STORY}<p><span class=alert>{OTHER}</span>",
    "a loose sentence with a named span": f"<div>{STORY}<span class=alert>Note</span> {OTHER}",
    "a custom element around the story": f"<app-nav>{LINKS}{STORY}<p>{OTHER}</app-nav>",
    "a paragraph on copyright": f"<div>{STORY}<p>Copyright 1976 {OTHER}</div>",
}


@pytest.mark.parametrize("case", FALSE_POSITIVE_CASES)
def test_keeps_content_that_resembles_boilerplate(case):
    assert OTHER in BlockRules().main_text(FALSE_POSITIVE_CASES[case])


def test_fuzzed_markup_yields_whole_blocks_in_document_order():
    tokens = re.findall(
        "<[^>]*>|[^<]+",
        "".join([STORY, LINKS, TEASER, *BOILERPLATE_SNIPPETS, *COMMENT_THREADS]),
    )
    for rng in map(random.Random, range(2000)):
        page = "".join(rng.choices(tokens, k=40))
        blocks = (block.text for block in parse_page(page)[0])
        extracted = filter(None, BlockRules().main_text(page).split("\n\n"))
        assert all(text in blocks for text in extracted)


MALFORMED_SNIPPETS = [
    "<svg/>",
    "<label>Search",
    "<button>Menu",
    "<span hidden>Skip",
    "<a href=/>Home",
    "<!-->",
    "<!--->",
    "<!-- note --!>",
    "<![CDATA[ a > b ]]>",
    "<![CDATA[ never closed >",
    f"<script src=/js/>show('<p>{OTHER}')</script>",
]


@pytest.mark.parametrize("slip", MALFORMED_SNIPPETS, ids=lambda snippet: snippet[:20])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_ignores_malformed_markup_before_article(tag, slip):
    page = f"{slip}{LINKS}<{tag}><h1>Title</h1><p>{FIRST}<p>{SECOND}</{tag}>"
    assert BlockRules().main_text(page) == f"Title\n\n{FIRST}\n\n{SECOND}"


def test_removes_blocks_inside_closed_link_or_control():
    for start, end in [("<a href=/next>", "</a>"), ("<button>", "</button>")]:
        assert (
            BlockRules().main_text(f"<p>{FIRST}</p>{start}<div>{OTHER}</div>{end}")
            == FIRST
        )


@pytest.mark.parametrize(
    "paragraph", [FIRST, f"{FIRST[:120]}x"], ids=["long", "middling"]
)
@pytest.mark.parametrize("title", ["", "<h1>Title</h1>"])
def test_teaser_does_not_replace_main_content(title, paragraph):
    for article_length, teaser_length in product([1, 2, 8, 10, 50], [1, 30]):
        teaser = f"<article><h3><a href=/n>Next</a></h3>{f'<p>{OTHER}' * teaser_length}</article>"
        article = f"<div>{title}{f'<p>{paragraph}' * article_length}</div>"
        for page in (article + teaser, teaser + LINKS + article):
            assert BlockRules().main_text(page).count(paragraph) == article_length


def reference_two_pass_filter(blocks):
    """Classify unmarked (text, is_link) blocks and return the text of the content blocks."""

    def classify(text, is_link):
        density = sum(word in STOP_WORDS for word in text.split()) / len(text.split())
        if is_link or len(text) < 70 or density < 0.08:
            return "bad" if is_link else "short"
        return "good" if len(text) >= 200 and density >= 0.16 else "nearly good"

    def resolve(labels, ambiguous, combine):
        def is_good(side):
            return (
                next((label for label in side if label in ("good", "bad")), "bad")
                == "good"
            )

        good = [
            combine(map(is_good, (labels[:i][::-1], labels[i:])))
            for i in range(len(labels))
        ]
        return [
            ("bad", "good")[g] if label == ambiguous else label
            for label, g in zip(labels, good)
        ]

    labels = resolve(
        resolve([classify(*block) for block in blocks], "nearly good", any),
        "short",
        all,
    )
    return [text for (text, _), label in zip(blocks, labels) if label == "good"]


def test_unmarked_pages_match_reference_two_pass_classifier():
    for rng in map(random.Random, range(300)):
        sizes = rng.choices([2, 8, 18, 30, 70], k=12)
        blocks = [
            (generate_text(rng.random(), size), rng.random() < 0.3) for size in sizes
        ]
        blocks += [(FIRST, False), (KEYWORDS, False)]
        rng.shuffle(blocks)
        page = "".join(
            f"<div>{'<a>' * is_link}{text}</div>" for text, is_link in blocks
        )
        assert BlockRules().main_text(page) == "\n\n".join(
            reference_two_pass_filter(blocks)
        )


def extract_article_text(page):
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = [
        " ".join(html.unescape(part).split()) for part in re.split("<[^>]*>", article)
    ]
    return "\n\n".join(filter(None, blocks))


def test_extracts_sample_pages_without_semantic_tags_or_class_names():
    pages = pq.read_table(f"{data_dir('sf0.1')}/pages.parquet")["html"].to_pylist()
    stripped = [
        re.sub(r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", p) for p in pages
    ]
    matches = sum(
        BlockRules().main_text(s) == extract_article_text(p)
        for s, p in zip(stripped, pages)
    )
    assert matches >= 0.99 * len(pages)


def test_handles_edge_case_pages(spark):
    long_page = f"<article>{f'<div><b><p>{FIRST}' * 5000}{'</i><' * 50_000}"
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", FIRST),
        (3, "u", FIRST),
        (4, "u", long_page),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    texts = ["", "", FIRST, FIRST, "\n\n".join([FIRST] * 5000) + "<" * 50_000]
    expected = Counter((*row[:2], text) for row, text in zip(rows, texts))
    assert Counter(map(tuple, extract_main_text(df).collect())) == expected
    assert extract_main_text(df.limit(0)).count() == 0


def test_query_returns_article_text_for_every_page(spark):
    input_dir = data_dir("sf0.1")
    result = collect_by_key(queries.extract_main_texts(spark, input_dir), "page_id")
    for page in queries.read_table(spark, input_dir, "pages").collect():
        text = extract_article_text(page["html"])
        assert tuple(result[page["page_id"]]) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )
