"""Labelled pages that the main-text model learns from.

The pages are made up.  Each shows a common layout; ``data-label`` says of an
element and all below it whether it is main text (``content``) or page
furniture (``other``).  What has no label is furniture.  Every layout comes
with each sample text in each ``SLOT``, so that neither the length nor the
wording of a text gives furniture away.
"""

SLOT = "[text]"
PROSE = (
    "The river had been low since March, and the ferry crossed it twice a day. Nobody in the village could remember a drier spring.",
    "We measured the field again in the morning. The numbers were close to those of last year, but the spread was wider than before.",
    "She closed the shop early. There was nothing left to sell, and the lorry would not come until Monday.",
    "A short answer.",
    "Prices rose by two per cent in May, the office said. Analysts had expected less; most of them now see a further rise in autumn.",
)
LINKS = "".join(f'<li><a href="/{word}">{word}</a></li>' for word in ("Home", "News", "Sport", "About us", "Contact"))
TEASERS = "".join(f'<div><a href="/story/{n}">Another story you may like, number {n}</a></div>' for n in range(4))
P = "".join(f"<p>{text}</p>" for text in PROSE)

LAYOUTS = (
    # News, with semantic elements.
    f"""<body><header class="site-header"><h2>The Daily Paper</h2></header><nav><ul>{LINKS}</ul></nav>
    <main><article data-label="content"><h1>Dry spring</h1>{P}</article></main>
    <aside class="sidebar"><h3>Most read</h3>{TEASERS}</aside><footer><p>&copy; The Daily Paper. All rights reserved.</p></footer></body>""",
    f"""<body><nav><ul>{LINKS}</ul></nav><div class="ad">{SLOT}</div>
    <article data-label="content"><h1>A short answer.</h1><p>{PROSE[3]}</p></article><footer>&copy; {SLOT}</footer></body>""",
    f"""<body><div class="advert banner">{SLOT}</div><article data-label="content"><h1>Market</h1>
    <p>{PROSE[4]}</p><aside class="related" data-label="other"><h4>Related</h4>{TEASERS}</aside><p>{PROSE[0]}</p>
    <div class="share social" data-label="other"><a href="#">Share</a> <a href="#">Post</a></div></article>
    <section class="comments" id="comments"><h3>Comments</h3><div class="comment"><p>{SLOT}</p></div>
    <div class="comment"><p>{SLOT}</p></div></section><footer class="footer"><p>{SLOT}</p></footer></body>""",
    # Blogs made of plain divisions.
    f"""<body><div id="header" class="header"><div class="logo">My notes</div></div><div id="menu" class="menu"><ul>{LINKS}</ul></div>
    <div id="content" class="post" data-label="content"><h2>Monday</h2>{P}</div>
    <div id="sidebar" class="sidebar widget"><h3>Archive</h3><ul>{LINKS}</ul><p>{SLOT}</p></div>
    <div id="footer" class="footer">{SLOT}</div></body>""",
    f"""<body><div class="cookie notice"><p>{SLOT}</p><button>Accept</button></div>
    <div class="navbar nav"><ul>{LINKS}</ul></div><div class="entry content" data-label="content"><h1>Field work</h1>
    <p>{PROSE[1]}</p><blockquote><p>{PROSE[2]}</p></blockquote><ul><li>One spade, well worn.</li><li>Two buckets.</li></ul></div>
    <div class="newsletter subscribe"><form><p>{SLOT}</p><label>Your address</label><button>Sign up</button></form></div>
    <div id="comments" class="comments reader"><ul><li class="comment reply"><p>{SLOT}</p></li></ul></div></body>""",
    # Documentation, with tables and code.
    f"""<body><div class="topbar navigation"><a href="/">Docs</a></div><div class="toc sidebar"><ul>{LINKS}</ul></div>
    <main class="main" data-label="content"><h1>Measuring</h1><p>{PROSE[1]}</p><pre>measure --field 3</pre>
    <table><tr><th>Year</th><th>Mean</th></tr><tr><td>2012</td><td>3.1</td></tr><tr><td>2013</td><td>2.9</td></tr></table>
    <dl><dt>Field</dt><dd>A piece of land that is measured as one.</dd></dl><h2>Spread</h2><p>{PROSE[4]}</p></main>
    <div class="breadcrumb pager"><a href="/a">Before</a> <a href="/b">Next</a></div><footer><p>{SLOT}</p></footer></body>""",
    # A shop and a forum.
    f"""<body><header><div class="logo">Lamps</div><form class="search"><input><button>Search</button></form></header><nav><ul>{LINKS}</ul></nav>
    <div class="promo sponsored advertisement"><p>{SLOT}</p></div>
    <section class="text body" data-label="content"><h1>Desk lamp</h1><p>{PROSE[2]}</p><p>{PROSE[3]}</p></section>
    <div class="alert popup modal notice"><p>{SLOT}</p></div><footer><ul>{LINKS}</ul><p>&copy; {SLOT}</p></footer></body>""",
    f"""<body><div class="header"><h1>Forum</h1></div><div class="article story" data-label="content"><h2>Which bucket?</h2><p>{PROSE[0]}</p>
    <figure><figcaption>The old bucket, in its place.</figcaption></figure><p>{PROSE[1]}</p></div>
    <div class="disqus discussion comments"><h3>3 comments</h3><div class="comment"><p>{SLOT}</p><p>{PROSE[3]}</p></div></div>
    <div class="banner consent cookie"><p>{SLOT}</p></div><div class="copyright">{SLOT}</div></body>""",
    # Bare pages.
    f"""<body data-label="content">{P}</body>""",
    f"""<body><ul>{LINKS}</ul><div data-label="content"><h1>Notes</h1>{P}</div><hr><p><a href="/">Back</a></p></body>""",
    f"""<body><nav><ul>{LINKS}</ul></nav><article data-label="content"><h1>{PROSE[2]}</h1><p><b>{PROSE[2]}<br><p>{PROSE[3]}</p></article><footer>Note. {SLOT}</footer></body>""",
)

# Names that page furniture goes by; each stands around plain paragraphs, beside the main text and inside it.
FURNITURE = (
    "comments", "comment-list", "respond", "discussion", "sidebar", "widget", "related", "ad", "ads", "advert", "sponsored", "promo",
    "cookie", "consent", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "signup", "search", "login", "menu", "nav",
    "breadcrumb", "header", "footer", "copyright", "share", "social",
)
MAIN = ("content", "post", "entry", "article", "main", "story", "text")

LAYOUTS += tuple(
    f"""<body><{tag} class="{name}"><p>{SLOT}</p></{tag}><div class="{MAIN[n % len(MAIN)]}" data-label="content"><h1>{PROSE[n % 5]}</h1>
    <p>{PROSE[(n + 1) % 5]}</p><p>{PROSE[n % 5]}</p><ul><li><p>{PROSE[3]}</p></li><li>{PROSE[2]}</li></ul><div class="{name}" data-label="other"><p>{SLOT}</p></div><div><p>{PROSE[(n + 2) % 5]}</p></div></div>
    <{tag} id="{name}"><h3>{name}</h3><p>{SLOT}</p><ul><li><p>{SLOT}</p><div><p>{PROSE[n % 5]}</p></div></li><li><p>{SLOT}</p></li></ul></{tag}></body>"""
    for n, name in enumerate(FURNITURE) for tag in [("div", "section", "aside", "form")[n % 4]])

LABELLED_PAGES = tuple(
    "".join(part + PROSE[(n + shift) % len(PROSE)] * (n < layout.count(SLOT)) for n, part in enumerate(layout.split(SLOT)))
    for layout in LAYOUTS for shift in range(len(PROSE)))
