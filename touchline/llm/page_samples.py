"""Labelled web pages to train text extraction on.

The pages are made up for training.  Each is put together from parts of known role in varying
markup, so that it is certain which of its texts belong to the article.
"""

from __future__ import annotations

from random import Random

_SYLLABLES = "an ber con dor el fin gar hum in jor ka lem mor nat or pel qui ras sol ten ur vis wen yor zan".split()


def _words(r: Random, least: int, most: int) -> str:
    return " ".join("".join(r.choices(_SYLLABLES, k=r.randint(1, 4))) for _ in range(r.randint(least, most)))


def _sentences(r: Random, most: int) -> str:
    return " ".join(_words(r, 1, 18).capitalize() + r.choice("....?!") for _ in range(r.randint(1, most)))


def _links(r: Random) -> str:
    items = "".join(f'<li><a href="/{k}">{_words(r, 1, 4)}{r.choice(["", "", ".", ","])}</a></li>' for k in range(r.randint(2, 8)))
    return f"<ul>{items}</ul>"


def _named(r: Random, tags: str, names: str, inside: str) -> str:
    """``inside`` within one of ``tags``, named by class or id with one of ``names``."""
    tag, name = r.choice(tags.split()), r.choice(names.split())
    if tag != "div" and r.random() < 0.5:
        return f"<{tag}>{inside}</{tag}>"
    extra = r.choice(["", "", " box", " wide", f" x{r.randint(1, 9)}"])
    return f'<{tag} {r.choice(["class", "class", "id"])}="{name}{extra}">{inside}</{tag}>'


def _text(r: Random, most: int = 2) -> str:
    return r.choice(["{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>"]).format(_sentences(r, most))


def _surroundings(r: Random) -> dict[str, str]:
    """One text of each role that is no part of the article."""
    comments = "".join(
        f'<div class="{r.choice(["comment", "reply", "comment-body"])}"><b>{_words(r, 1, 2)}</b><p>{_sentences(r, 5)}</p></div>'
        for _ in range(r.randint(1, 4))
    )
    fields = f'<label>{_words(r, 1, 3)}</label><input name="q"><button>{_words(r, 1, 2)}</button>'
    mark = r.choice(["&copy; ", "&#169; 2024 ", "Copyright ", ""])
    return {
        "menu": _named(r, "nav nav div", "menu nav navbar navigation breadcrumb topnav", _links(r)),
        "header": _named(r, "header div", "header masthead site-header top logo", r.choice([_text(r, 1), f"<h1>{_words(r, 1, 4)}</h1>{_text(r, 1)}"])),
        "advert": _named(r, "div div aside section", "ad ads advert advertisement banner sponsored promo promotion", _text(r)),
        "notice": _named(r, "div div section", "notice cookie cookies cookie-notice consent alert gdpr privacy popup modal", _text(r) + r.choice(["", "<button>OK</button>"])),
        "sidebar": _named(r, "aside aside div", "sidebar widget side rail", f"<h3>{_words(r, 1, 4)}</h3>" + r.choice([_links(r), _text(r)])),
        "form": _named(r, "form form div", "newsletter subscribe search signup login form contact", f"{r.choice(['', _text(r, 1)])}<form>{fields}</form>"),
        "related": _named(r, "div section aside", "related more recommended read-more also popular trending", f"<h3>{_words(r, 1, 4)}</h3>{_links(r)}"),
        "share": _named(r, "div div ul", "share social sharing tags meta follow", f'<a href="#">{_words(r, 1, 1)}</a> <a href="#">{_words(r, 1, 1)}</a>'),
        "comments": _named(r, "section div", "comments comment-list discussion responses replies disqus", f"<h3>{_words(r, 1, 3)}</h3>{comments}"),
        "footer": _named(r, "footer footer div", "footer site-footer bottom copyright legal colophon", f"{mark}{_words(r, 1, 2)} &middot; {_sentences(r, 1)}"),
    }


def _article(r: Random, kept: set[str]) -> str:
    def keep(text: str) -> str:
        kept.add(text)
        return text

    title = f"<h1>{keep(_words(r, 1, 14).capitalize() + r.choice(['', '', '.']))}</h1>"
    parts = [r.choice(["{}", "{}", "<header>{}</header>"]).format(title)] if r.random() < 0.9 else []
    for _ in range(r.randint(1, 14)):
        shape = r.random()
        text = keep(_sentences(r, r.choice([1, 1, 3, 8])))
        if shape < 0.75:
            parts.append(r.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<div>{}</div>", '<p class="text">{}</p>']).format(text))
        elif shape < 0.82:
            parts.append(f"<blockquote><p>{text}</p></blockquote>")
        elif shape < 0.9:
            parts.append(f"<h2>{keep(_words(r, 1, 7))}</h2><p>{text}</p>")
        else:
            parts.append(f"<ul><li>{text}</li><li>{keep(_words(r, 2, 9))}</li></ul>")
    if r.random() < 0.5:  # what is not the article's own can stand inside it
        strange = _surroundings(r)
        for role in r.sample(["advert", "form", "related", "share", "comments", "notice", "sidebar", "menu"], r.randint(1, 3)):
            parts.insert(len(parts) if role == "comments" else r.randint(1, len(parts)), strange[role])
    tag = r.choice(["article", "article", "article", "main", "div", "section"])
    name = r.choice(["content", "post", "entry", "story", "article", "article-body", "main", "text", "post-content"])
    return f"<{tag}>{''.join(parts)}</{tag}>" if tag in ("article", "main") and r.random() < 0.6 else f'<{tag} class="{name}">{"".join(parts)}</{tag}>'


def labelled_pages(count: int, seed: int = 11) -> list[tuple[str, set[str]]]:
    """Pages as (html, texts of the blocks that belong to the article)."""
    r = Random(seed)
    pages = []
    for _ in range(count):
        kept: set[str] = set()
        around = _surroundings(r)
        before = [around[k] for k in ("notice", "header", "menu", "advert", "sidebar", "form") if r.random() < 0.5]
        after = [around[k] for k in ("share", "related", "comments", "sidebar", "advert", "form", "notice") if r.random() < 0.35]
        last = [around["footer"]] if r.random() < 0.9 else []
        body = "".join([*before, _article(r, kept), *after, *last])
        if r.random() < 0.3:
            body = f'<div class="{r.choice(["page", "wrapper", "container", "site"])}">{body}</div>'
        pages.append((f"<html><head><title>{_words(r, 2, 9)}</title></head><body>{body}</body></html>", kept))
    return pages
