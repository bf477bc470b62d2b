"""Hand-written pages in the manner of common site software, to learn article text from.

All content is made up. Text blocks that start with ``@`` belong to the article.
"""

PAGES = {
    "site framework with one form around the page": """
        <body><form id="aspnetForm" method="post" action="/news.aspx"><div class="aspNetHidden"><input type="hidden" value="x"></div>
        <div id="top"><a href="/">Brook Valley Council</a> <a href="/contact">Contact us</a></div>
        <div id="ctl00_menu"><ul><li><a>Services</a></li><li><a>Planning</a></li><li><a>News</a></li></ul></div>
        <div id="ctl00_MainContent"><h1>@Bridge works begin in May</h1><p>@The old bridge over the brook will be closed for six weeks
        while its deck is renewed.</p><p>@Buses will stop on the north bank.</p><p>@Thank you for your patience.</p></div>
        <div id="bottom"><p>Brook Valley Council, Mill Lane 1</p><a>Privacy</a> <a>Accessibility</a></div></form></body>""",
    "blog with comments": """
        <body class="single-post"><header id="masthead" class="site-header"><p class="site-title"><a>Slow Kitchen</a></p>
        <nav class="main-navigation"><ul class="menu"><li><a>Recipes</a></li><li><a>About</a></li></ul></nav></header>
        <div class="site-content"><main><article class="post type-post"><h1 class="entry-title">@Barley soup for cold days</h1>
        <div class="entry-meta">Posted on <time>3 March</time> by <a>Ida</a></div><div class="entry-content">
        <p>@Soak the barley overnight. In the morning it has doubled in size.</p><h2>@What you need</h2>
        <ul><li>@200 g barley</li><li>@Two leeks</li><li>@Salt</li></ul><p>@Serve it hot.</p></div>
        <div class="sharedaddy"><h3>Share this:</h3><a>Mail</a></div></article><section id="comments" class="comments-area">
        <h2 class="comments-title">Two thoughts on this soup</h2><ol class="comment-list"><li class="comment"><div class="comment-body">
        <p>We made this on Sunday and everybody asked for more. The leeks are a good idea.</p></div></li></ol>
        <form class="comment-form"><p>Leave a reply</p></form></section></main>
        <aside class="widget-area"><h2>Recent posts</h2><ul><li><a>Rye bread</a></li></ul></aside></div>
        <footer class="site-footer">Made with flour and patience</footer></body>""",
    "page with comments of an outside service": """
        <body><div class="nav-bar"><a>Trail Notes</a><a>Maps</a></div><div class="c-prose"><h1>@Across the salt flats</h1>
        <p>@We left before sunrise, as the ground softens once the sun is up and walking becomes hard work.</p>
        <p>@By noon we could see the hut.</p><p>@It was closed.</p></div>
        <div id="disqus_thread"><div><p>I was there last year and found the hut closed as well. Does anybody know who keeps the key?</p>
        <p>Ask at the inn in the village, they have one and lend it to walkers for a small deposit.</p></div></div>
        <div class="foot">Trail Notes since 2004</div></body>""",
    "encyclopedia": """
        <body><div id="mw-page-base"></div><div id="content" class="mw-body" role="main"><h1 id="firstHeading">@Lantern beetle</h1>
        <div id="siteSub">From the open field guide</div><div id="mw-content-text"><p>@The <b>lantern beetle</b> is a small beetle of wet
        meadows.<sup>[1]</sup> It is active at dusk.</p><h2>@Description</h2><p>@Adults are 8 mm long and dark green.</p>
        <table class="infobox"><tr><th>@Order</th><td>@Beetles</td></tr></table><h2>@Range</h2><p>@Lowlands.</p></div></div>
        <div id="mw-navigation"><h2>Navigation menu</h2><div role="navigation"><ul><li><a>Main page</a></li><li><a>Random page</a></li>
        </ul></div></div><div id="footer" role="contentinfo"><ul><li>This page was last edited on 2 May.</li></ul></div></body>""",
    "manual": """
        <body><div class="wy-grid"><nav class="wy-nav-side"><div role="search"><form><input></form></div><p>Contents</p><ul><li><a>Install</a></li>
        <li><a>Configure</a></li></ul></nav><section class="content-wrap"><div role="navigation"><ul><li><a>Docs</a></li><li>Install</li></ul></div>
        <div role="main" class="document"><h1>@Install</h1><p>@Unpack the archive and run the setup program.</p>
        <pre>@tar xf pump.tar
        ./setup</pre><div class="admonition note"><p>@Note</p><p>@You need a compiler.</p></div><p>@Then restart.</p></div>
        <footer><a>Previous</a><a>Next</a><hr><p>Copyright the pump authors.</p></footer></section></div></body>""",
    "newspaper laid out in tables": """
        <body><table width=100%><tr><td colspan=2><font size=5>The Harbour Post</font></td></tr><tr><td class=left width=120><a>Front page</a><br>
        <a>Shipping</a><br><a>Weather</a></td><td class=story><h2>@Ferry back in service</h2><p>@The night ferry sailed again on Monday after
        a month in dock.<p>@Its new engine uses a third less fuel, the company said.<p>@Tickets cost the same.</td></tr>
        <tr><td colspan=2><small>Printed and published at the harbour. All rights reserved.</small></td></tr></table></body>""",
    "page of plain paragraphs": """
        <body><h1>@Notes on tuning a harpsichord</h1><p>@Start from the A above middle C and tune fifths a little narrow.</p>
        <p>@Check the thirds as you go. They should beat slowly and evenly.</p><hr><p>@Good luck!</p></body>""",
    "shop magazine with generated class names": """
        <body><div id="root"><div class="css-1x2ab"><a>Shop</a><a>Magazine</a><a>Basket (0)</a></div><div class="css-9kq0z"><div class="css-77aef">
        <h1>@How to wax a coat</h1><p>@Warm the wax until it is soft, then rub it into the cloth in small circles.</p><p>@Do the seams twice.</p>
        <div class="css-44promo newsletter-signup"><p>Get our letter every month and save on your first order.</p></div>
        <p>@Hang the coat in a warm room overnight.</p></div></div><div class="css-5bottom"><a>Returns</a><a>Jobs</a><p>We ship on weekdays.</p></div>
        </div></body>""",
}
