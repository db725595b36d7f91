"""Hand-written pages in layouts that training never saw, each with its main text. Everything in them is made up."""

P1 = "The harbour was quiet when the first boats came in, and nobody on the quay had slept."
P2 = "By noon the wind had turned, which is why the nets were hung to dry behind the sheds."
P3 = "Old charts show the sandbank further east; since the storm it has moved by half a mile."
P4 = "What the council will do about the breakwater is to be settled in the spring."
C1 = "I was there too and it was not quiet at all."
C2 = "Great read, thanks for posting!"
LINKS = '<a href="/a">Home</a> <a href="/b">News</a> <a href="/c">Sport</a> <a href="/d">Weather</a>'

PAGES = [
    # comments under an unusual name
    (f'<body><div class="story"><h1>Harbour</h1><p>{P1}</p><p>{P2}</p></div><div class="discussion"><p>{C1}</p><p>{C2}</p></div></body>', f"Harbour {P1} {P2}"),
    # a row of links without any name
    (f"<body><div>{LINKS}</div><article><h1>Harbour</h1><p>{P1}</p><p>{P2}</p></article></body>", f"Harbour {P1} {P2}"),
    # an advert inside a paragraph
    (f'<article><h1>Harbour</h1><p>{P1} <span class="ad">Buy boots now</span> {P2}</p><p>{P3}</p></article>', f"Harbour {P1} {P2} {P3}"),
    # a paragraph whose name only sounds like a menu
    (f'<article><h1>Harbour</h1><p>{P1}</p><div class="menu-text"><p>{P2}</p></div><p>{P3}</p></article>', f"Harbour {P1} {P2} {P3}"),
    # the title in a header of the article
    (f"<header><p>The Daily Gull</p></header><article><header><h1>Harbour</h1></header><p>{P1}</p><p>{P2}</p></article>", f"Harbour {P1} {P2}"),
    (f'<body><div id="top-navigation">{LINKS}</div><div role="main"><h1>Sandbank</h1><p>{P3}</p><p>{P4}</p></div><div id="site-info">© 2024 The Gull</div></body>',
     f"Sandbank {P3} {P4}"),
    (f'<div class="wrapper"><div class="topbar">{LINKS}</div><div class="post-body"><h2>Sandbank</h2><p>{P3}</p><ul><li>{P1}</li><li>{P2}</li></ul></div></div>',
     f"Sandbank {P3} {P1} {P2}"),
    (f'<main><h1>Wind</h1><p>{P2}</p><blockquote>{P1}</blockquote><p>{P4}</p></main><aside><h2>Read also</h2><ul><li><a href="/x">Old boats</a></li></ul></aside>',
     f"Wind {P2} {P1} {P4}"),
    (f'<article class="news-article"><h1>Wind</h1><p>{P1}</p><div class="share-buttons"><a href="/f">Share</a> <a href="/t">Post</a></div><p>{P2}</p></article>',
     f"Wind {P1} {P2}"),
    (f'<div class="cookie-bar"><p>We use cookies to improve your visit. <a href="/ok">Accept</a></p></div><article><h1>Wind</h1><p>{P1}</p><p>{P4}</p></article>',
     f"Wind {P1} {P4}"),
    (f'<article><h1>Nets</h1><p>{P2}</p><p>{P3}</p></article><section id="user-comments"><article><p>{C1}</p></article><article><p>{C2}</p></article></section>',
     f"Nets {P2} {P3}"),
    (f'<table><tr><td class="sidebar">{LINKS}</td><td class="content"><h1>Nets</h1><p>{P2}</p><p>{P3}</p></td></tr></table>', f"Nets {P2} {P3}"),
    (f'<body><article><h1>Nets</h1><p>{P2}</p><p>{P1}</p><form action="/s"><p>Your address <input></p><button>Send</button></form></article></body>', f"Nets {P2} {P1}"),
    (f'<div id="page"><div id="masthead">The Daily Gull</div><div id="story"><h1>Nets</h1><p>{P2}<p>{P3}</div><div id="colophon">All rights reserved</div></div>',
     f"Nets {P2} {P3}"),
    (f'<article><h1>Quay</h1><p>{P1} See <a href="/map">the map of the quay</a> for more.</p><p>{P4}</p></article><footer>{LINKS}</footer>',
     f"Quay {P1} See the map of the quay for more. {P4}"),
    (f'<article><h1>Quay</h1><p>{P1}</p><h2>Later</h2><p>{P4}</p><aside class="newsletter-signup"><p>Get our letter every morning.</p></aside><p>{P2}</p></article>',
     f"Quay {P1} Later {P4} {P2}"),
    (f'<ol class="breadcrumbs"><li><a href="/">Start</a></li><li><a href="/n">News</a></li></ol><main><h1>Quay</h1><p>{P1}</p><p>{P3}</p></main>', f"Quay {P1} {P3}"),
    (f'<main><article><h1>Quay</h1><p>{P1}</p><pre>high 06:12\nlow  12:40</pre><p>{P3}</p></article></main>', f"Quay {P1} high 06:12 low 12:40 {P3}"),
    (f'<article><h1>Tide</h1><p>{P3}</p><table><tr><th>Day</th><th>High</th></tr><tr><td>Monday</td><td>06:12</td></tr></table><p>{P1}</p></article>',
     f"Tide {P3} Day High Monday 06:12 {P1}"),
    (f'<div class="promo-banner"><p>Boots at half price, only today!</p></div><div class="entry"><h1>Tide</h1><p>{P3}</p><p>{P1}</p></div>', f"Tide {P3} {P1}"),
    (f'<div class="entry"><h1>Tide</h1><p>{P3}</p><p>{P1}</p></div><div class="responses"><h3>2 responses</h3><div><b>Ann</b><p>{C1}</p></div><div><b>Bo</b><p>{C2}</p></div></div>',
     f"Tide {P3} {P1}"),
    (f'<article><p class="alert">You are reading an old version.</p><h1>Tide</h1><p>{P3}</p><p>{P2}</p></article>', f"Tide {P3} {P2}"),
    (f'<article><h1>Storm</h1><p>{P3} <small class="sponsored">Paid by Boots &amp; Co</small></p><p>{P4}</p></article>', f"Storm {P3} {P4}"),
    (f'<article><h1>Storm</h1><p>{P3} It was <em class="strong-word">very</em> loud.</p><p>{P4}</p></article>', f"Storm {P3} It was very loud. {P4}"),
    (f'<header class="site-header"><div>The Daily Gull</div><nav>{LINKS}</nav></header><section class="article-content"><h1>Storm</h1><p>{P3}</p><p>{P4}</p></section>',
     f"Storm {P3} {P4}"),
    (f'<main><h1>Storm</h1><figure><img src="x.png"><figcaption>The sheds after the storm</figcaption></figure><p>{P3}</p><p>{P2}</p></main>',
     f"Storm The sheds after the storm {P3} {P2}"),
    (f'<div class="container"><div class="row"><div class="col"><article><h1>Spring</h1><p>{P4}</p><p>{P1}</p></article></div><div class="col widget-area"><p>Most read this week</p></div></div></div>',
     f"Spring {P4} {P1}"),
    (f'<article><h1>Spring</h1><p>{P4}</p><div class="related-stories"><h3>More</h3><ul><li><a href="/1">Old boats</a></li><li><a href="/2">New nets</a></li></ul></div><p>{P1}</p></article>',
     f"Spring {P4} {P1}"),
    (f'<p>{LINKS}</p><div class="text"><h1>Spring</h1><p>{P4}</p><p>{P2}</p></div><p>{LINKS}</p>', f"Spring {P4} {P2}"),
    (f'<article><header><h1>Spring</h1></header><div class="prose"><p>{P4}</p><p>{P3}</p></div><footer><p>Filed under harbours</p></footer></article>', f"Spring {P4} {P3}"),
    (f'<dialog class="modal"><p>Log in to go on reading.</p></dialog><main><h1>Boats</h1><p>{P1}</p><p>{P2}</p></main>', f"Boats {P1} {P2}"),
    (f'<main><h1>Boats</h1><p>{P1}</p><p>{P2}</p></main><div class="feedback"><h3>Readers say</h3><p>{C1}</p><p>{C2}</p></div>', f"Boats {P1} {P2}"),
]
