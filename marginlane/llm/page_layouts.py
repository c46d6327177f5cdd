"""Page layouts marked by hand, from which the page model is trained.

``keep`` marks an element as main text with all below it, ``drop`` takes an
element below out again. In the text, PARAGRAPH and LINE stand for prose of a
paragraph's and a heading's length, and LINKS for a list of links.
"""

PARAGRAPH = (
    "The committee met again on Tuesday, and after a long debate its members agreed to open the old bridge to cyclists. "
    "Work begins in spring; until then, the ferry runs twice an hour. Nobody expects delays."
)
LINE = "A bridge for everyone"
LINKS = "".join(f'<li><a href="/{t}">{t}</a></li>' for t in ("Home", "News", "About us", "Contact"))

LAYOUTS = (
    # news and magazine pages
    "<body><header><a href='/'>LINE</a></header><nav><ul>LINKS</ul></nav><article keep><h1>LINE</h1><p>PARAGRAPH</p><p>PARAGRAPH</p><p>LINE.</p></article><footer>LINE</footer></body>",
    "<body><nav><ul>LINKS</ul></nav><div class='ad'>LINE.</div><article keep><h1>LINE</h1><p>PARAGRAPH</p><p>LINE.</p><p>PARAGRAPH</p></article><footer>&copy; LINE</footer></body>",
    "<body><div class='banner ad'>PARAGRAPH</div><main><article keep><h1>LINE</h1><p>PARAGRAPH</p><div drop class='ad advert'>PARAGRAPH</div><p>PARAGRAPH</p><ul><li>LINE.</li><li>LINE.</li></ul></article><aside class='sidebar'><h2>LINE</h2><ul>LINKS</ul></aside></main><footer><p>LINE</p><ul>LINKS</ul></footer></body>",
    "<body><header class='site-header'><h1>LINE</h1><p>LINE</p></header><main keep><h1>LINE</h1><p>PARAGRAPH</p><h2>LINE</h2><p>PARAGRAPH</p></main><section class='comments' id='comments'><h2>LINE</h2><div class='comment'><p>PARAGRAPH</p></div><div class='comment'><p>LINE.</p></div></section><footer>LINE</footer></body>",
    "<body><article keep><header><h1>LINE</h1></header><p>PARAGRAPH</p><blockquote><p>PARAGRAPH</p></blockquote><p>PARAGRAPH</p><section drop class='comments'><h3>LINE</h3><article class='comment'><p>PARAGRAPH</p></article><article class='comment'><p>PARAGRAPH</p></article></section><footer drop><ul>LINKS</ul></footer></article></body>",
    "<body><div class='cookie-notice' role='dialog'><p>PARAGRAPH</p><button>OK</button></div><div id='header'>LINE<ul class='menu'>LINKS</ul></div><div id='content' keep><h1>LINE</h1><p>PARAGRAPH</p><p>PARAGRAPH</p></div><div id='footer'><p>PARAGRAPH</p></div></body>",
    # blogs
    "<body><div id='wrapper'><div id='nav' class='navigation'><ul>LINKS</ul></div><div class='post' keep><h2 class='post-title'>LINE</h2><div class='post-body entry-content'><p>PARAGRAPH</p><p>LINE.</p><pre>LINE</pre></div><div drop class='share social'><ul>LINKS</ul></div></div><div id='sidebar' class='widget'><h3>LINE</h3><p>PARAGRAPH</p><ul>LINKS</ul></div></div></body>",
    "<body><div class='container'><div class='row'><div class='main-content' keep><h1>LINE</h1><div class='text'><p>PARAGRAPH</p><p>PARAGRAPH</p></div></div><div class='related'><h3>LINE</h3><ul>LINKS</ul></div><div class='newsletter signup'><form><p>LINE.</p><label>LINE</label></form></div></div></div><div class='footer'>LINE</div></body>",
    "<body><div class='page'><div class='entry' keep><h1>LINE</h1><p>PARAGRAPH</p><p>PARAGRAPH</p><p>PARAGRAPH</p></div><ol class='commentlist'><li class='comment reply'><p>PARAGRAPH</p></li><li class='comment'><p>LINE.</p></li></ol><form class='comment-form' id='respond'><p>LINE.</p></form></div></body>",
    "<body><nav class='breadcrumb'><ol>LINKS</ol></nav><section class='article-body' keep><h1>LINE</h1><p>PARAGRAPH</p><figure><figcaption>LINE.</figcaption></figure><p>PARAGRAPH</p></section><section class='recommended'><h2>LINE</h2><ul>LINKS</ul></section><div class='popup modal'><p>PARAGRAPH</p></div></body>",
    # handbooks, forums, old and plain pages
    "<body><aside class='toc'><ul>LINKS</ul></aside><main role='main' keep><h1>LINE</h1><p>PARAGRAPH</p><dl><dt>LINE</dt><dd>PARAGRAPH</dd></dl><table><tr><td>LINE</td><td>LINE</td></tr></table></main><div class='notice warning'>PARAGRAPH</div><footer class='copyright'>LINE</footer></body>",
    "<body><table><tr><td class='menu'><ul>LINKS</ul></td><td class='content' keep><h1>LINE</h1><p>PARAGRAPH</p><p>PARAGRAPH</p></td></tr></table><center>LINE</center></body>",
    "<body keep><h1>LINE</h1><p>PARAGRAPH</p><p>PARAGRAPH</p><p>PARAGRAPH</p></body>",
    "<body keep><div drop class='nav'><ul>LINKS</ul></div><h1>LINE</h1><p>PARAGRAPH</p><h2>LINE</h2><p>PARAGRAPH</p><hr><div drop class='footer'>LINE</div></body>",
    # pages without main text
    "<body><nav><ul>LINKS</ul></nav><form class='login'><p>LINE.</p><label>LINE</label></form><footer>LINE</footer></body>",
    "<body><header>LINE</header><nav><ul>LINKS</ul></nav><ul class='listing'>LINKS</ul><aside><p>PARAGRAPH</p></aside><footer><p>PARAGRAPH</p></footer></body>",
)

# Names in class, id and role attributes of what surrounds the main text, and of the main text.
FURNITURE = (
    "ad ads advert advertisement banner breadcrumb comment comments consent cookie copyright dialog disqus footer form gdpr header login masthead menu meta modal "
    "nav navbar navigation newsletter notice pagination popup promo recommended related reply respond search share sidebar signup social sponsor sponsored "
    "subscribe tags toc toolbar warning widget"
).split()
MAIN = "article body content entry main post story text".split()


def furnished_pages() -> list[str]:
    """A page for each name of furniture, which stands inside and outside the main text."""
    return [
        f"<body><div class='{name}'><p>PARAGRAPH</p></div><div class='{main}' keep><h1>LINE</h1><p>PARAGRAPH</p><div drop class='{name}'><p>PARAGRAPH</p></div>"
        f"<div><p>PARAGRAPH</p></div><p>LINE.</p></div><div class='{name}'><div><ul>LINKS</ul><p>LINE.</p></div></div></body>"
        for name, main in zip(FURNITURE, MAIN * len(FURNITURE))
    ]


def marked_pages() -> list[str]:
    """All labelled pages with their text filled in."""
    return [x.replace("PARAGRAPH", PARAGRAPH).replace("LINKS", LINKS).replace("LINE", LINE) for x in (*LAYOUTS, *furnished_pages())]
