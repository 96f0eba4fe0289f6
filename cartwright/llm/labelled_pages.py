"""Small web pages, made up for training, whose main text is marked.

``<main-text>`` and ``</main-text>`` surround what a reader came for; they are no part of the pages.
The wording is irrelevant: only tags, classes and ids are learned from.
"""

_STORY = "<main-text><h1>A title of some words</h1><p>The first paragraph tells the story in a few sentences, with <a href='#'>a link</a> and <b>bold</b> words.</p><p>The second one goes on for a while longer and ends it.</p><blockquote>A quotation of some length.</blockquote><ul><li>one point of the text</li><li>another point of the text</li></ul></main-text>"
_TABLE = "<main-text><section><h2>Figures of the year</h2><h3>By month</h3><ol><li>first of the months</li></ol></section><table><tr><th>month</th><td>amount of the month</td></tr></table><pre>code of the example</pre></main-text>"
_MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/a'>News</a></li><li><a href='/b'>Contact us</a></li></ul>"
_ADS = "<p>Buy two for the price of one, only this week</p><a href='/x'>Order now</a>"
_TALK = "<h3>3 replies</h3><ul><li><p>I do not agree with this at all, said a reader.</p></li><li><p>Thanks, a reader wrote, this was of use.</p></li></ul>"
_FORM = "<form action='/s'><label>Your address</label><input><select><option>weekly</option></select><textarea>write here</textarea><button>Send it</button></form>"

LABELLED_PAGES = (
    f"<body><div><div>{_STORY}{_TABLE}</div><div>{_STORY}</div></div></body>",
    f"<body><div>{_MENU}</div><div><div>{_TABLE}{_STORY}</div></div><div><p>Printed in the town</p></div></body>",
    f"<body><header class='site-header'><p>The daily paper of the town</p></header><nav>{_MENU}</nav><article>{_STORY}</article><footer><p>All rights reserved by the paper</p></footer></body>",
    f"<body><div class='cookie-notice'><p>We use cookies to make this site better for you.</p><button>Accept</button></div><div id='menu'>{_MENU}</div><main>{_STORY}{_TABLE}</main><aside class='sidebar'><h3>Most read</h3>{_MENU}</aside></body>",
    f"<body><div id='header' class='top-bar'>{_MENU}</div><div class='ad advert'>{_ADS}</div><div id='content' class='post-content'>{_STORY}</div><section id='comments' class='comment-list'>{_TALK}</section><div id='footer' class='copyright'><p>Terms and conditions apply to all</p></div></body>",
    f"<body><div class='breadcrumbs'>{_MENU}</div><div class='entry-content article-body'>{_STORY}</div><div class='share social'>{_MENU}</div><div class='related-posts'><h3>You may also like</h3>{_MENU}</div>{_FORM}</body>",
    f"<body><div class='banner promo sponsored'>{_ADS}</div><article class='post story'>{_TABLE}<aside class='ad-slot ads'>{_ADS}</aside>{_STORY}<div class='newsletter signup subscribe'>{_FORM}</div></article><div class='comments reader-comments discussion'>{_TALK}</div></body>",
    f"<body><div class='navbar navigation nav-menu'>{_MENU}</div><div class='popup modal consent gdpr'><p>Please accept our privacy terms first</p></div><div class='text main-content'>{_STORY}</div><div class='widget side rail'>{_MENU}</div><div class='author-box tags pagination'>{_MENU}</div><div class='disqus responses replies thread'>{_TALK}</div></body>",
    f"<body><div class='alert notice warning'><p>This site will be closed for work tonight</p></div><div role='navigation'>{_MENU}</div><div role='main'>{_STORY}</div><div role='complementary'>{_ADS}</div><div role='contentinfo'><p>Printed and made in the town</p></div><div role='search'>{_FORM}</div></body>",
)
