"""Synthetic web pages in a variety of layouts, with their ground-truth main text."""

import random
import re

from tests.llm.corpus import random_text

# HTML page layout templates.
TRAINING_TEMPLATES = (
    "<header>{banner}</header><nav>{menu}</nav><main><article>{story}</article>"
    "<aside>{side}</aside></main><section>{talk}</section><footer>{foot}</footer>",
    '<div class="cookie-bar">{notice}</div><div class="menu">{menu}</div><div id="content">{story}'
    '</div><div class="sidebar">{side}</div><div id="comments">{talk}</div>'
    '<div class="footer">{foot}</div>',
    "<div>{menu}</div><div>{notice}</div><div><div>{story}</div><div>{side}</div></div>"
    "<div>{talk}</div><div>{foot}</div>",
    '<nav>{menu}</nav><div class="layout left-sidebar"><div class="widget">{side}</div>'
    '<article class="post comments-open">{story}<footer>{foot}</footer></article></div>{talk}',
    '<form><div class="navbar">{menu}</div><div class="ad">{notice}</div><article>{story}'
    '<div class="comments">{talk}</div></article></form><footer>{foot}</footer>',
)
HELD_OUT_TEMPLATES = (
    "<table><tr><td>{menu}<td>{story}<td>{side}<tr><td>{talk}<tr><td>{foot}</table>",
    '<div class="page has-ads"><div class="topbar">{menu}</div><div class="row"><div class="col-8">'
    '<div class="entry">{story}</div><div class="replies">{talk}</div></div>'
    '<div class="col-4">{side}</div></div></div><div class="popup">{notice}</div>',
    '<site-head>{menu}</site-head><main class="with-sidebar"><section><article><div class="text">'
    "{story}</div></article></section><section>{side}</section></main><section>{talk}</section>"
    "<site-foot>{foot}</site-foot>",
)


def generate_pages(
    templates: tuple[str, ...], n_pages: int, scrambled: bool
) -> list[tuple[str, str]]:
    """Generate (html, main text) pairs. `scrambled` randomizes every id and class attribute."""
    return [
        _PageGenerator(templates[n % len(templates)], n, scrambled).page()
        for n in range(n_pages)
    ]


def generate_training_pages() -> list[tuple[str, str]]:
    """Generate the training pages used to fit the default weights."""
    return generate_pages(TRAINING_TEMPLATES, 400, False) + generate_pages(
        TRAINING_TEMPLATES, 200, True
    )


class _PageGenerator:
    def __init__(self, template: str, page_index: int, scrambled: bool) -> None:
        self.frame = template
        self.scrambled = scrambled
        self.lines = []
        self.random = random.Random(f"{template} {page_index} {scrambled}")

    def page(self) -> tuple[str, str]:
        html = self.frame.format(
            banner=f"<h1>{self.label()}</h1><p>{self.text(5, 30)}</p>",
            menu=self.links(),
            notice=self.pick(self.text(8, 40), f"We use cookies. {self.text(3, 9)}"),
            story=self.story(),
            side=self.pick(
                self.teasers(), f"<h3>{self.label()}</h3><p>{self.text()}</p>"
            ),
            talk=self.comments(),
            foot=self.pick(f"© {self.label()}", f"<p>{self.text()}</p>", self.links()),
        )
        if self.scrambled:
            attr_pattern = r'\b(class|id)="([^"]*)"'
            html = re.sub(
                attr_pattern,
                lambda match: f'{match[1]}="{random_text(1, match[2])}"',
                html,
            )
        return html, "\n".join(self.lines)

    def story(self) -> str:
        parts = [self.kept(self.pick("h1", "h1", "h2"), self.label()), self.paragraph()]
        for _ in range(self.random.randint(1, 5)):
            parts += [
                self.pick(self.passage, self.passage, self.intruder)(),
                self.paragraph(),
            ]
        return "".join(parts) + self.ending()

    def passage(self) -> str:
        def render_items(tag: str) -> str:
            return "".join(self.kept(tag, self.text(1, 8)) for _ in range(3))

        topic = self.pick(
            "related-work", "discussion", "side-effects", "social-life", "method"
        )
        return self.pick(
            lambda: self.kept("h2", self.label()),
            lambda: self.kept("p", self.text(1, 5)),
            lambda: f"<p>{self.kept('a', self.label())}</p>",
            lambda: f"<ul>{render_items('li')}</ul>",
            lambda: f"<table><tr>{render_items('td')}</table>",
            lambda: f"<blockquote>{self.paragraph()}</blockquote>",
            lambda: f'<div class="note">{self.paragraph()}</div>',
            lambda: f'<div class="highlight">{self.kept("pre", self.text(3, 20))}</div>',
            lambda: f'<section id="{topic}">{self.kept("h2", self.label())}{render_items("p")}</section>',
            lambda: f'<section id="{topic}">{self.paragraph()}</section>',
        )()

    def intruder(self) -> str:
        css_class = self.pick(
            "ad", "ad-slot", "promo", "sponsored", "social-box", "trending", "partner"
        )
        return self.pick(
            f'<div class="{css_class}">{self.text(3, 45)}</div>',
            f'<div class="{css_class}">{self.text(3, 45)}</div>',
            f'<div class="{css_class}"><p>{self.text(3, 12)}</p></div>',
            f'<div class="{css_class}"><p><a>{self.label()}</a></p><p>{self.text(3, 12)}</p></div>',
            f'<ins class="{css_class}">{self.text(3, 40)}</ins>',
            f"<div>{self.pick('Advertisement', 'Sponsored')}</div>",
            f"<aside><p>{self.text()}</p></aside>",
            f"<form><p>{self.text(3, 12)}</p><label>{self.label()}</label></form>",
        )

    def ending(self) -> str:
        share_links = " ".join(f"<a>{self.label()}</a>" for _ in range(4))
        comment_html = f"<p>{self.text()}</p>"
        return self.pick(
            "",
            f"<p>{share_links}</p>",
            f"<h3>{self.label()}</h3>{self.links()}",
            f'<div class="related"><h3>{self.label()}</h3>{self.teasers()}</div>',
            f'<div class="comments">{comment_html}</div>',
            (
                ""
                if self.scrambled
                else f'<section id="comments">{comment_html}</section>'
            ),
            f"<h3>{self.label()}</h3>{self.comments(least=2)}",
            f"<article>{comment_html}</article>",
            f"<div>© {self.label()}. All rights reserved.</div>",
            "".join(f"<p><a>{self.label()}</a></p>" for _ in range(5)),
        )

    def comments(self, least: int = 0) -> str:
        template = self.pick(
            "<div><div>{}</div><p>{}</p></div>",
            '<div class="comment"><p><b>{}</b></p><p>{}</p><a>Reply</a></div>',
            "<li><span>{}</span><div>{}</div></li>",
        )
        n = self.random.randint(least, 9)
        return "".join(
            template.format(random_text(1, self.random.random()), self.text())
            for _ in range(n)
        )

    def teasers(self) -> str:
        template = "<div><h4><a>{}</a></h4><p>{}</p></div>"
        return "".join(
            template.format(self.label(), self.text(6, 20)) for _ in range(3)
        )

    def links(self) -> str:
        return f"<ul>{''.join(f'<li><a>{self.label()}</a>' for _ in range(4))}</ul>"

    def paragraph(self) -> str:
        return self.kept("p", self.text())

    def kept(self, tag: str, text: str) -> str:
        self.lines.append(text)
        return f"<{tag}>{text}</{tag}>"

    def text(self, least: int = 8, most: int = 50) -> str:
        words = random_text(self.random.randint(least, most), self.random.random())
        return words + self.pick(".", ".", "?", "")

    def label(self) -> str:
        return random_text(self.random.randint(1, 3), self.random.random())

    def pick(self, *options):
        return self.random.choice(options)
