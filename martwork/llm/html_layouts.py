"""Generate labelled synthetic pages in common site layouts, for training without manual labels.

Each page places an article of filler text among menus, notices, adverts, forms and comments.
Sections are marked with semantic tags, with class names, or not at all, so a model has to learn
both markup hints and page structure. Labels are exact because they are assigned during generation.
"""

import random
import string

from martwork.llm.html_features import LABEL_ATTRIBUTE

# Semantic tag and typical class names for each page section.
_SECTION_MARKUP = {
    "header": ("header", ("header", "site-header", "masthead", "topbar")),
    "menu": ("nav", ("nav", "main-menu", "navbar", "breadcrumbs")),
    "notice": ("dialog", ("cookie-banner", "notice", "consent", "alert")),
    "advert": ("aside", ("ad", "advert", "sponsored", "promo")),
    "links": ("aside", ("related-posts", "share", "tags", "pagination")),
    "sidebar": ("aside", ("sidebar", "widget", "right-rail")),
    "form": ("form", ("newsletter", "search", "login")),
    "comments": ("section", ("comments", "comment-list", "discussion", "replies")),
    "footer": ("footer", ("footer", "site-footer", "legal")),
    "article": (
        "article",
        ("post", "entry-content", "story", "main", "content", "articleBody"),
    ),
}
_NOTICES = ("We use cookies.", "© All rights reserved.", "Subscribe now!", "Sponsored")


def example_page(number: int) -> str:
    """Generate one labelled HTML page deterministically, using ``number`` as the seed."""
    return _SiteGenerator(random.Random(number)).page()


class _SiteGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.chance = rng
        self.style = rng.choice(["tags", "classes", "mixed", "mixed", "bare", "bare"])
        self.has_generated_names = self.maybe(0.6)

    def page(self) -> str:
        has_article = self.style in ("bare", "mixed") or self.maybe(0.9)
        main_column = (self.article() if has_article else "") + self.some(
            "links", "comments", "form"
        )
        if self.maybe(0.4):
            main_column = self.chance.choice(
                ["<main>{}</main>", "<div>{}</div>"]
            ).format(main_column)
        has_side_note = has_article and self.maybe(0.2)
        side_column = (
            self.phrase(3, 30) if has_side_note else self.some("sidebar", "advert")
        )
        columns = self.chance.sample([main_column, side_column], 2)
        columns_html = self.chance.choice(
            ["{}{}"] * 4
            + ["<div>{}{}</div>", '<div id="content">{}{}</div>']
            + [
                "<table><tr><td>{}</td><td>{}</td></table>",
                "<table><tr><td>{}<tr><td>{}</table>",
            ]
        ).format(*columns)
        top_sections = ("notice", "header", "menu", "advert")
        bottom_sections = ("advert", "menu", "footer", "notice")
        body = self.some(*top_sections) + columns_html + self.some(*bottom_sections)
        return f"<html><body>{f'<div>{body}</div>' if self.maybe(0.3) else body}</body></html>"

    def article(self) -> str:
        parts = [
            f'<{tag} {LABEL_ATTRIBUTE}="1">{text}</{tag}>'
            for tag, text in self.article_parts()
        ]
        for kind in ("advert", "links", "form", "sidebar"):
            if self.maybe(0.15):
                parts.insert(
                    self.chance.randint(0, len(parts)), self.part(kind, inside=True)
                )
        body = f"<div>{''.join(parts)}</div>" if self.maybe(0.25) else "".join(parts)
        for kind in ("footer", "comments"):
            body += self.part(kind, inside=True) * self.maybe(0.15)
        title = self.title() * self.maybe(0.65)
        if self.maybe(0.2):
            return title + (body if self.maybe(0.6) else self.marked("article", body))
        if self.maybe(0.12):
            segments = title + "".join(parts[:2]), "".join(parts[2:])
            template = self.marked("article", "{}")
            return self.part("advert", inside=True).join(map(template.format, segments))
        return self.marked("article", title + body)

    def title(self) -> str:
        level = self.chance.choice("11112")
        title = f'<h{level} {LABEL_ATTRIBUTE}="1">{self.phrase(2, 12)}</h{level}>'
        wrapper = {"tags": "header", "classes": 'div class="entry-header"'}.get(
            self.style, "div"
        )
        return (
            f"<{wrapper}>{title}</{wrapper.split()[0]}>" if self.maybe(0.3) else title
        )

    def article_parts(self) -> list[tuple[str, str]]:
        """Generate a ``(tag, content)`` pair for each element of the article body."""
        texts = [self.prose() for _ in range(self.chance.choice([1, 2, 3, 5, 8, 14]))]
        layout = self.chance.choice(
            ["p", "p", "rich", "rich", "div", "breaks", "boxes", "rows"]
        )
        if layout == "rich":
            return [
                self.passage() if self.maybe(0.35) else ("p", text) for text in texts
            ]
        if layout == "breaks":
            return [("div", "<br><br>".join(texts))]
        if layout == "rows":
            tag, row_prefix = self.chance.choice(
                [("table", "<tr><td>"), ("ul", "<li>")]
            )
            return [(tag, row_prefix + row_prefix.join(texts))]
        if layout == "boxes":
            tag, group_size = self.chance.choice(
                ["section", "div"]
            ), self.chance.choice([1, 2, 4])
            template = self.chance.choice(
                ["<p>{}</p>", "<p>{}</p>", "<div><p>{}</p></div>"]
            )
            groups = (
                texts[start : start + group_size]
                for start in range(0, len(texts), group_size)
            )
            return [(tag, "".join(map(template.format, group))) for group in groups]
        return [(layout, text) for text in texts]

    def passage(self) -> tuple[str, str]:
        """Generate a subheading, list, quotation, code block, figure, table or linked paragraph."""
        tag, template = self.chance.choice(
            [
                ("h2", "{0}"),
                ("h3", "{0}"),
                ("ul", "<li>{0}</li><li>{1}</li><li>{2}</li>"),
                ("ol", "<li>{0}<li>{1}"),
                ("dl", "<dt>{0}<dd>{2}"),
                ("blockquote", "{2}"),
                ("blockquote", "<p>{2}</p>"),
                ("pre", "{1}"),
                ("figure", "<figcaption>{1}</figcaption>"),
                ("table", "<tr><th>{0}<th>{0}<tr><td>{1}<td>{0}"),
                ("p", '<a href="/">{1}</a> {0}'),
            ]
        )
        return tag, template.format(self.phrase(1, 5), self.phrase(2, 14), self.prose())

    def some(self, *kinds: str) -> str:
        return "".join(self.part(kind) for kind in kinds if self.maybe(0.55))

    def part(self, kind: str, *, inside: bool = False) -> str:
        """Generate a boilerplate section. Inside an article, only link lists may be unmarked."""
        notice_phrase = self.chance.choice(_NOTICES) * self.maybe(0.35)
        notice = f"{notice_phrase} {self.phrase(3, 30)}{'.' * self.maybe(0.6)}"
        notice = f"<p>{notice}</p>" if self.maybe(0.5) else notice
        level = self.chance.choice("2334")
        heading = f"<h{level}>{self.phrase(1, 3)}</h{level}>" * self.maybe(0.6)
        if kind == "header":
            logo_template = self.chance.choice(
                ['<h1><a href="/">{}</a></h1>', "<div>{}</div>"]
            )
            content = logo_template.format(
                self.phrase(1, 3)
            ) + self.links() * self.maybe(0.6)
        elif kind in ("menu", "links"):
            content = heading * (kind == "links") + self.links()
        elif kind == "sidebar":
            content = (
                heading + f"<p>{self.prose()}</p>" * self.maybe(0.5) + self.links()
            )
        elif kind == "comments":
            content = heading + self.comments()
        else:
            content = (
                heading * (kind == "form") + notice + self.links() * self.maybe(0.25)
            )
        return self.marked(kind, content, always=inside and kind != "links")

    def comments(self) -> str:
        template = self.chance.choice(
            [
                "<div><div>{}</div><p>{}</p></div>",
                '<div><b>{}</b><p>{}</p><a href="/">Reply</a></div>',
                "<article><h4>{}</h4><p>{}</p></article>",
                "<p><b>{}</b> {}</p>",
                '<ul><li><a href="/">{}</a><div>{}</div></li></ul>',
            ]
        )
        count = self.chance.randint(1, 6)
        return "".join(
            template.format(self.phrase(1, 3), self.prose()) for _ in range(count)
        )

    def links(self) -> str:
        max_words = self.chance.choice([2, 2, 9])
        count = self.chance.randint(2, 7)
        links = [f'<a href="/">{self.phrase(1, max_words)}</a>' for _ in range(count)]
        if self.maybe(0.6):
            return f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        return f"<div>{' | '.join(links)}</div>"

    def marked(self, kind: str, content: str, *, always: bool = False) -> str:
        style = self.style
        if style == "mixed":
            style = self.chance.choice(["tags", "classes", "classes", "bare"])
        tag, class_names = _SECTION_MARKUP[kind]
        use_semantic_class = (
            always or style == "classes" or (style, kind) == ("tags", "comments")
        )
        generated_class_attr = (
            f' class="c{list(_SECTION_MARKUP).index(kind)}"' * self.has_generated_names
        )
        class_attr = (
            f' class="{self.chance.choice(class_names)}"'
            if use_semantic_class
            else generated_class_attr
        )
        tag = tag if style == "tags" else "div"
        return f'<{tag}{class_attr} {LABEL_ATTRIBUTE}="{int(kind == "article")}">{content}</{tag}>'

    def prose(self) -> str:
        words = self.phrase(1, self.chance.choice([4, 20, 60, 60, 150]))
        link = f' <a href="/">{self.phrase(1, 4)}</a> {self.phrase(1, 9)}' * self.maybe(
            0.15
        )
        notice_phrase = f" {self.chance.choice(_NOTICES)}" * self.maybe(0.05)
        return words + link + notice_phrase + "." * self.maybe(0.8)

    def phrase(self, min_words: int, max_words: int) -> str:
        lengths = self.chance.choices(
            range(2, 10), k=self.chance.randint(min_words, max_words)
        )
        words = " ".join(string.ascii_lowercase[:length] for length in lengths)
        return words + "." * self.maybe(0.2)

    def maybe(self, probability: float) -> bool:
        return self.chance.random() < probability
