"""Synthetic web pages with random layouts, paired with their expected article lines."""

import random

from tests.llm.corpus import generate_text

# The semantic tag and CSS class commonly used for each page section.
_SECTION_MARKUP = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "article": ("article", "post"),
    "sidebar": ("aside", "sidebar"),
    "comments": ("section", "comments"),
    "footer": ("footer", "footer"),
}


def generate_page(seed, markup, n_paragraphs):
    """Return a random HTML page and its expected article lines.

    ``markup`` selects what identifies each section: semantic ``tags``, class ``names`` or ``nothing``.
    """
    rng = random.Random(seed)

    def generate_words(min_words, max_words):
        return generate_text(rng.randint(min_words, max_words), rng.random())

    def generate_sentence(min_clauses, max_clauses):
        return (
            ", ".join(
                generate_words(4, 12)
                for _ in range(rng.randint(min_clauses, max_clauses))
            )
            + "."
        )

    def generate_links():
        return (
            "<ul>"
            + "".join(f'<li><a href="/">{generate_words(1, 4)}</a>' for _ in range(5))
            + "</ul>"
        )

    def wrap_in_div(content):
        return f'<div class="x{rng.randrange(999)}">{content}</div>'

    def render_section(name, content):
        tag, css_class = _SECTION_MARKUP[name]
        named_div = f'<div class="{css_class}">{content}</div>'
        return {"tags": f"<{tag}>{content}</{tag}>", "names": named_div}.get(
            markup
        ) or wrap_in_div(content)

    site_name = generate_words(1, 2)
    title = generate_words(3, 8)
    lines = [generate_sentence(2, 8) for _ in range(n_paragraphs)]
    heading_tag, site_tag = rng.choice([("h1", "div"), ("h1", "div"), ("h2", "h1")])
    heading = f"<{heading_tag}>{title}</{heading_tag}>"
    body = "".join(f"<p>{line}</p>" for line in lines)
    article = rng.choice(
        [
            heading + body,
            heading + wrap_in_div(body),
            wrap_in_div(heading) + wrap_in_div(body),
        ]
    )
    comment_template = rng.choice(
        ["<div><b>{}</b><p>{}</p></div>", "<li><div>{} wrote:</div><div>{}</div></li>"]
    )
    comments = [
        comment_template.format(generate_words(1, 2), generate_sentence(1, 8))
        for _ in range(rng.randint(2, 9))
    ]
    columns = render_section("article", article) + rng.choice(
        ["", render_section("comments", "".join(comments))]
    )
    sidebar = render_section(
        "sidebar",
        f"<h3>{generate_words(1, 2)}</h3><p>{generate_sentence(1, 3)}</p>{generate_links()}",
    )
    columns = rng.sample([rng.choice([columns, wrap_in_div(columns)]), sidebar], 2)
    page_parts = [
        f"<html><head><title>{rng.choice([title, f'{title} | {site_name}'])}</title></head><body>",
        render_section(
            "header",
            f"<{site_tag}>{site_name}</{site_tag}><p>{generate_words(3, 6)}</p>",
        ),
        render_section("menu", generate_links()),
        rng.choice(
            [
                "",
                render_section(
                    "notice", f"<p>{generate_sentence(1, 3)}</p><button>OK</button>"
                ),
            ]
        ),
        rng.choice([str, wrap_in_div])("".join(columns)),
        render_section(
            "footer",
            f"<p>© {generate_sentence(1, 2)}</p>{rng.choice(['', generate_links()])}",
        ),
    ]
    return "".join(page_parts), [title, *lines]
