"""Hand-written HTML page templates with an English article. All sites and texts are fictional."""

from string import Formatter

ARTICLE = {
    "title": "Harbour ferry returns after a long winter",
    "p1": (
        "The first ferry of the year left the north quay shortly after seven on Monday, carrying "
        "eleven passengers, two bicycles and a crate of seedlings for the island school."
    ),
    "p2": (
        "Repairs to the hull took longer than planned, because the yard had to wait for steel. The "
        "crew used the time to repaint the cabin and to replace benches that had been in service "
        "for forty years. Islanders meanwhile relied on a fishing boat that ran twice a week."
    ),
    "p3": (
        "Fares stay as they were last summer. The council will review the timetable in June, when "
        "it has counted how many people use the new evening crossing."
    ),
    "p4": (
        "A second boat is to follow next spring if the money can be found. It would be electric, "
        "and would charge at the island pier while the passengers come aboard. Drawings are on "
        "show in the library until the end of the month."
    ),
    "short": "Nobody was late.",
    "subtitle": "What changes for passengers",
    "item1": "Tickets can now be bought on board",
    "item2": "Dogs travel free of charge",
    "quote": "I have never been so glad to hear that engine, and I have heard it all my life.",
}

BOILERPLATE = {
    "links": "".join(
        f'<li><a href="/{name}">{name}</a></li>'
        for name in ("Home", "Local", "Sport", "Events")
    ),
    "row": '<a href="/a">Start</a> / <a href="/b">Region</a> / <a href="/c">Transport</a>',
    "stories": (
        '<li><a href="/1">Bakery on Mill Lane wins a regional prize</a></li>'
        '<li><a href="/2">Five walks to try before the nettles grow</a></li>'
    ),
    "site": "The Coast Courier",
    "cookies": "This site stores small files on your device to remember your choices.",
    "advert": "Sleep better tonight with a mattress made to measure. Delivery is free until May.",
    "about": (
        "The Courier has reported on the coast since 1921. It is owned by its readers and written "
        "by a small team who live in the towns they cover."
    ),
    "legal": "&copy; 2024 Coast Courier Ltd. No part may be reproduced without permission.",
    "signup": "Get the morning briefing in your inbox every weekday.",
    "remark1": "Good news at last. My mother has not been to the mainland since November.",
    "remark2": (
        "I took this boat every day for twelve years and I cannot see why it needs a second one. "
        "The money would be better spent on the road to the quay, which floods whenever the tide "
        "is high and the wind is in the west. Has anybody on the council ever tried to walk it?"
    ),
}

# Templates used for error analysis while designing the training layouts.
TUNING_TEMPLATES = [
    """<header class="site-header"><p class="site-title">{site}</p><nav><ul>{links}</ul></nav>
    </header><div id="primary"><main><article class="post type-post category-news tag-social">
    <header class="entry-header"><h1>{title}</h1></header><div class="entry-content"><p>{p1}<p>{p2}
    <h2>{subtitle}</h2><ul><li>{item1}<li>{item2}</ul><p>{p3}</div><footer class="entry-footer">
    {row}</footer></article><div id="comments" class="comments-area"><h2>2 replies</h2>
    <ol class="comment-list"><li class="comment"><article class="comment-body"><footer>Kim says:
    </footer><div class="comment-content"><p>{remark2}</div></article></ol></div></main></div>
    <footer>{legal}</footer>""",
    """<div class="layout has-sidebar"><div class="content"><h1>{title}</h1><p>{p1}<p>{p2}<p>{p3}
    </div><div class="sidebar"><h3>About</h3><p>{about}</div></div>""",
    "<p>{p1}</p>",
    "<h1>{title}</h1><p>{short}</p>",
    """<nav>{row}</nav><article><h1>{title}</h1><p>{p1}</article><section class="comments">
    <div class="comment"><p>{remark2}<p>{remark2}</div><div class="comment"><p>{remark2}</div>
    <div class="comment"><p>{remark1}</div></section><footer>{legal}</footer>""",
    """<div role="banner"><h1>{site}</h1></div><div role="navigation">{row}</div><div role="main">
    <h2>{title}</h2><p>{p1}<p>{short}<blockquote>{quote}</blockquote><p>{p4}</div>
    <div role="complementary"><p>{about}</div><div role="contentinfo">{legal}</div>""",
    """<div id="menu">{row}</div><div id="text"><h1>{title}</h1>{p1}<br><br>{p2}<br><br>{p3}</div>
    <div id="bottom">{legal}</div>""",
    """<nav><ul>{links}</ul></nav><main><div class="hero"><h1>{title}</h1></div>
    <div class="block"><div class="rich"><p>{p1}</div></div><div class="block"><div class="rich">
    <p>{p2}</div></div><div class="block"><div class="advert">{advert}</div></div>
    <div class="block"><div class="rich"><p>{p3}</div></div></main><footer>{legal}</footer>""",
    """<article><h1>{title}</h1><p>{p1}<p class="ad">{advert}<p>{p2}
    <div class="newsletter"><p>{signup}<form><input><button>Join</button></form></div><p>{p3}
    </article>""",
    """<div class="flex items-center top-0"><ul>{links}</ul></div><div class="mx-auto max-w-3xl">
    <h1 class="text-3xl text-left">{title}</h1><div class="mt-4 text-left"><p>{p1}<p>{p2}<p>{p4}
    </div></div><div class="border-t text-sm">{legal}</div>""",
    """<header>{site}</header><article><h1>{title}</h1><p>{p1}<h2>{subtitle}</h2><ul><li>{item1}
    <li>{item2}</ul></article><aside><h2>Latest</h2><ul>{stories}</ul></aside>""",
    """<aside><article><h2>Our story</h2><p>{about}<p>{remark2}<p>{about}</article></aside>
    <main><article><h1>{title}</h1><p>{p3}</article></main>""",
    """<div class="cookie-notice">{cookies}</div><main><h1>{title}</h1><section><p>{p1}</section>
    <section><h2>{subtitle}</h2><dl><dt>{item1}<dd>{p3}<dt>{item2}<dd>{p4}</dl></section></main>""",
    """<nav><ul>{links}</ul></nav><div class="ad">{advert}</div><footer><p>{about}<p>{legal}
    </footer>""",
    """<div class="page"><div class="left"><ul>{links}</ul></div><div class="right"><h1>{title}</h1>
    <p>{p1}<p>{p2}<p>{p3}</div></div><div class="footer">{legal}</div>""",
    """<header><h1>{site}</h1><p>{about}</header><article class="story comments-open"><h2>{title}
    </h2><p>{p1}<p>{p2}<p>{short}</article><div id="disqus_thread"><p>{remark1}<p>{remark2}</div>""",
    """<nav>{row}</nav><article><h1>{title}</h1><p>{short}</article><footer>{about}</footer>""",
    """<main><article><h1>{title}</h1><p>{p1}<aside class="related"><h3>See also</h3><ul>{stories}
    </ul></aside><p>{p2}<figure><blockquote><p>{quote}</blockquote></figure><p>{p4}</article>
    <h2>Reader comments</h2><div><h4>Sam</h4><p>{remark1}</div><div><h4>Lee</h4><p>{remark2}</div>
    </main><div role="dialog"><p>{cookies}<button>Agree</button></div>""",
    """<div class="topnav">{row}</div><div class="maincontent"><h1>{title}</h1><p>{p1}
    <div class="adbox">{advert}</div><p>{p2}<div class="commentlist"><p>{remark1}<p>{remark2}</div>
    </div><div class="pagefooter"><p>{about}</div>""",
    "{p2}",
]

# Templates that are only ever scored in aggregate, so they measure generalization to unseen sites.
HELD_OUT_TEMPLATES = [
    """<a href="#c">Skip to content</a><div class="gdpr-bar"><span>{cookies}</span></div><header>
    <a href="/">{site}</a><ul>{links}</ul></header><main id="c"><ol class="breadcrumb">{links}</ol>
    <article><h1>{title}</h1><p class="lead">{p1}<div class="article__body"><p>{p2}
    <div class="ad-container"><span>Advertisement</span><p>{advert}</div><p>{p3}<p>{p4}</div>
    </article></main><footer><p>{about}<p>{legal}</footer>""",
    """<div id="wrap"><div id="hd">{site}</div><div id="bd"><div id="story"><h1>{title}</h1><p>{p1}
    <p>{p2}</div><div id="rail"><h4>Top stories</h4><ul>{stories}</ul></div></div>
    <div id="ft">{legal}</div></div>""",
    """<nav class="navbar"><ul>{links}</ul></nav><div class="container"><div class="row">
    <div class="col-md-8"><h1>{title}</h1><hr><p>{p1}<p>{p2}<blockquote><p>{quote}</blockquote>
    <p>{p3}<hr><div class="card"><h5>Leave a Comment:</h5><form><textarea></textarea>
    <button>Submit</button></form></div><div class="media comment"><h5>Kim</h5>{remark2}</div></div>
    <div class="col-md-4"><div class="card widget"><h5>About</h5><div>{about}</div></div></div>
    </div></div><footer>{legal}</footer>""",
    "<article><p>{p3}</p></article>",
    """<header><nav>{row}</nav></header><div class="docs with-nav"><nav class="toc"><ul>{stories}
    </ul></nav><div class="document"><section><h1>{title}</h1><p>{p1}<section><h2>{subtitle}</h2>
    <ol><li><p>{item1}<li><p>{item2}</ol><pre>{short}</pre><p>{p3}</section></section></div></div>
    <footer>{legal}</footer>""",
    """<table><tr><td colspan="2"><font size="6">{site}</font><tr><td><ul>{links}</ul>
    <td><h2>{title}</h2><p>{p1}<p>{p2}<p>{p4}<tr><td colspan="2"><small>{legal}</small></table>""",
    """<div class="notice-banner" role="alert">{cookies}</div><article><header><h1>{title}</h1>
    </header><p>{p1}<p>{p2}<footer><p>{about}</footer><section id="comments"><h2>Comments</h2>
    <article><header>Sam</header><p>{remark2}</article><article><header>Lee</header><p>{remark1}
    </article></section></article>""",
    """<div id="root"><div class="css-1x2"><div class="css-9fk"><ul>{links}</ul></div>
    <div class="css-77a"><div class="css-b3"><h1>{title}</h1></div><div class="css-c8"><p>{p1}
    <p>{p2}<h2>{subtitle}</h2><p>{p3}</div></div><div class="css-0qz"><ul>{stories}</ul>
    <p>{legal}</div></div></div>""",
    """<div class="Header">{site}</div><div class="ArticleBody"><h1>{title}</h1>
    <div class="Paragraph">{p1}</div><div class="Paragraph">{p2}</div>
    <div class="SponsoredLink">{advert}</div><div class="Paragraph">{p4}</div></div>
    <div class="UserComments"><div class="Paragraph">{remark2}</div></div>""",
    "<div>{row}</div><h1>{title}</h1><p>{p1}<p>{p2}<p>{short}<hr><address>{legal}</address>",
    """<main><article><h1>{title}</h1><div class="share-buttons">{row}</div><p>{p1}<table>
    <tr><th>{subtitle}<tr><td>{item1}<tr><td>{item2}</table><p>{p3}</article>
    <section class="related-articles"><article><h3><a href="/x">More on ferries</a></h3><p>{about}
    </article></section></main><form class="signup"><p>{signup}<input></form>""",
    """<div class="site sidebar-right"><div class="masthead">{site}</div><div class="entry">
    <h1>{title}</h1><p>{p2}<p>{p4}</div><div class="widget-area"><p>{about}<p>{advert}</div></div>""",
    """<header><form><label>Search this site</label><input></form></header><main><h1>{title}</h1>
    <p>{p1}</main><aside><p>{about}<p>{remark2}</aside><footer><p>{legal}</footer>""",
    """<ul class="menu">{links}</ul><div class="post"><h1>{title}</h1><p>{p1}<p>{p3}</div>
    <ul class="comments"><li><p>{remark1}<ul class="children"><li><p>{remark2}<ul class="children">
    <li><p>{remark2}</ul></ul><li><p>{remark2}</ul>""",
    """<div class="cookie-consent"><p>{cookies}</div><header>{site}<nav>{row}</nav></header>
    <form><h2>Sign in</h2><p>{signup}<input></form><footer>{legal}</footer>""",
    """<nav>{row}</nav><article><h1>{title}</h1><section><p>{p1}</section><ins class="adsbygoogle">
    </ins><section><h2>{subtitle}</h2><p>{p2}</section><div class="promo-box"><h3>Offer</h3>
    <p>{advert}</div><section><p>{p4}</section></article><div class="copyright">{legal}</div>""",
    """<div id="kopf">{site}</div><div id="navi"><ul>{links}</ul></div><div id="inhalt">
    <h1>{title}</h1><p>{p1}<p>{p2}<p>{p3}</div><div id="kommentare"><h3>Kommentare</h3><div>
    <b>Kim</b><p>{remark1}</div></div><div id="fuss">{legal}</div>""",
    """<div class="sidebar"><p>{about}<ul>{links}</ul></div><div class="main"><h1>{title}</h1>
    <blockquote>{quote}</blockquote><p>{p2}<p>{short}<p>{p4}<div class="subscribe-notice">{signup}
    </div></div>""",
    """<header><h1><a href="/">{site}</a></h1></header><div class="blog-posts">
    <div class="post-outer"><h3 class="post-title">{title}</h3><div class="post-body">{p1}<br><br>
    {p2}</div><div class="post-footer">{row}</div></div><div class="comments"><dl><dt>Sam said...
    <dd><p>{remark2}</dl></div></div>""",
    """<div class="ad leaderboard">{advert}</div><main><article><h1>{title}</h1><p>{p1}<p>{p2}<p>{p3}
    <p>{p4}</article></main><div class="modal"><h2>Before you go</h2><p>{signup} {about}</div>""",
]


def page_and_article(layout: str) -> tuple[str, str]:
    """Render a template and return the page HTML and its expected main text."""
    fields = [field for _, field, _, _ in Formatter().parse(layout)]
    article = "\n\n".join(ARTICLE[field] for field in fields if field in ARTICLE)
    return layout.format(**ARTICLE, **BOILERPLATE), article
