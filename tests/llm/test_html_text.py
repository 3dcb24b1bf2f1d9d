"""Main text of pages put together from known parts. All pages here are made up for the tests."""

import random
import time

import pytest

from larder.llm.html_text import main_text

STORY = [f"Paragraph {i} tells at some length what the people of the town did on that day and why." for i in range(6)]


def article(*parts):
    return f"<body><nav><a href=/>Home</a></nav><article>{''.join(parts)}</article></body>"


@pytest.mark.parametrize("image", ["<img alt=Bob's src=x>", "<img alt=x title=5\"6 >", "<img alt='a > b' src=\"c > d\">", "<img alt = 'it' data-x=a=b's>"])
def test_quotes_in_attributes(image):
    assert main_text(article(*[f"<p>{image}{p}</p>" for p in STORY])) == "\n\n".join(STORY)


@pytest.mark.parametrize("name", ["class='related-work'", "id=notice-of-change", "class='history social-life'", "id='banner_of_1920'"])
def test_names_inside_an_article_that_tell_its_topic(name):
    links = "<p><a href=/a>Read this one too</a> <a href=/b>and that one</a></p>"
    page = article(f"<p>{STORY[0]}</p><div {name}>", *[f"<p>{p}</p>" for p in STORY[1:]], links, "</div>")
    assert main_text(page) == "\n\n".join(STORY)


@pytest.mark.parametrize("name", ["class=comments", "id='comment-list'", "class='box related-posts'", "class='ad'", "class='cookie-notice'", "class='widget share-buttons'"])
def test_surroundings_inside_an_article(name):
    page = article(*[f"<p>{p}</p>" for p in STORY[:3]], f"<div {name}><p>{STORY[3]}</p></div>", f"<p>{STORY[4]}</p>")
    assert main_text(page) == "\n\n".join([*STORY[:3], STORY[4]])


def test_buttons_and_menus_without_an_end():
    for control in ("<button>Share", "<button type=button><b>Share</b>", "<select><option>One<option>Two"):
        page = article(f"<p>{STORY[0]}</p>{control}<p>{STORY[1]}</p><div>{control}</div><p>{STORY[2]}</p>")
        assert main_text(page) == "\n\n".join(STORY[:3])


def test_time_grows_with_the_page():
    """Tags that never close, closing tags without a start, and many marked articles."""
    for part in ("<div><p>Word.</p>", "<section></div>", "<article class=comment><p>Word.</p>", "<b><i>", "<button>x", "<a title='x"):
        took = []
        for n in (12_500, 50_000):
            start = time.process_time()
            main_text(part * n)
            took.append(time.process_time() - start)
        assert took[1] < 10 * took[0] + 0.5, part


def test_pages_of_random_parts():
    rng = random.Random(5)
    around = ["<div class=ad>Buy two of these.</div>", "<aside><p>Elsewhere</p></aside>", "<script>if (a<b) { p('</p>') }</script>", "<!-- <p>old</p> -->", "<form><input name=q><button>Go</button></form>", "<style>p{}</style>"]
    for _ in range(200):
        parts, expected = [], []
        for paragraph in rng.sample(STORY, rng.randint(1, 6)):
            words = paragraph.split()
            shown = [f"<em>{w}</em>" if rng.random() < 0.1 else w for w in words]
            parts.append(f"<p>{rng.choice([' ', chr(10), '  '])}{rng.choice([' ', chr(10), chr(9)]).join(shown)} &amp; so&nbsp;on</p>")
            expected.append(paragraph + " & so on")
            parts += rng.sample(around, rng.randint(0, 2))
        assert main_text(article(*parts)) == "\n\n".join(expected)
