"""Small invented web pages whose main text is marked, to train the block classifier.

Blocks inside an element with the attribute ``data-keep`` are main text.
"""

SAMPLE_PAGES = (
    """<html><head><title>Harbour reopens</title></head><body><header><a href="/">The Daily Tide</a></header>
    <nav><ul><li><a href="/news">News</a></li><li><a href="/sport">Sport</a></li><li><a href="/arts">Arts</a></li></ul></nav>
    <div class="ad">Fresh fish delivered to your door every Friday.</div>
    <article data-keep><h1>Harbour reopens after the storm</h1>
    <p>The harbour opened again on Monday after three weeks of repairs to the outer wall, which the storm had broken in two places.</p>
    <p>Boats left early.</p><p>The <a href="/port">port office</a> expects the full ferry timetable to return before the end of the month.</p>
    <p>No one was hurt.</p></article>
    <aside><h3>Most read</h3><p><a href="/1">Ten walks along the coast</a></p></aside>
    <footer>Copyright The Daily Tide. All rights reserved.</footer></body></html>""",
    """<body><div id="cookie-notice">We use cookies to improve this site. By reading on you accept our terms and our privacy policy.</div>
    <div class="menu"><a href="/a">Home</a> <a href="/b">Recipes</a> <a href="/c">About</a></div>
    <div class="post-content" data-keep><h2>Barley soup</h2><p>Soak the barley overnight, then cook it slowly with carrots, leeks and a bay leaf until it is soft.</p>
    <ul><li>200 g barley</li><li>Two leeks</li></ul><p>Serve hot.</p></div>
    <div class="comments"><h3>Comments</h3><p>I made this twice last week and my whole family loved it, even the children who never eat leeks.</p><p>Too salty!</p></div>
    <form><label>Your comment</label><button>Send</button></form></body>""",
    """<body><p><a href="/">Start</a> | <a href="/archive">Archive</a> | <a href="/mail">Mail</a></p>
    <p data-keep>When the first railway reached the valley, the mill owners feared for their canal, and for a while they were right to do so.</p>
    <p data-keep>Within ten years the canal carried less than half of its former load, and the lock keepers had to look for other work in the town.</p>
    <p data-keep>The towpath is now a quiet trail that walkers and herons share, and the old lock houses have become small museums.</p>
    <p data-keep>It never froze.</p>
    <p data-keep>In the last dry summer a class of pupils found a lost barge in the mud, with its cargo of slates still stacked in rows.</p>
    <p><a href="/2">Next page of the archive</a></p></body>""",
    """<body><p><a href="/k1">Why the bees of our city make better honey than those in the fields</a></p>
    <p><a href="/k2">How a retired baker taught three hundred neighbours to keep their own sour dough</a></p>
    <p data-keep>A beekeeper needs patience, a calm hand and a place where the morning sun reaches the hive before the wind does.</p>
    <p data-keep>Start in May.</p>
    <p data-keep>A swarm that moves in early has the whole summer to build its comb and to fill it before the first cold nights.</p>
    <p><a href="/k3">Nine plants that feed wild bees from the first warm day to the last</a></p></body>""",
    """<body><div class="site-header"><h1><a href="/">Star Notes</a></h1></div><main data-keep><h1>Reading the winter sky</h1>
    <section><h2>Orion</h2><p>Orion stands in the south.</p><p>Its three belt stars point down to Sirius, the brightest star of the night, and up to the red eye of the bull.</p></section></main>
    <div class="sidebar"><p>Subscribe to our letter and never miss a shower of shooting stars again.</p><ul><li><a href="/m">Moon</a></li></ul></div>
    <div class="share"><a href="/s">Share</a></div><div id="footer"><p>Star Notes is run by volunteers.</p></div></body>""",
    """<body><nav><a href="/x">Index</a></nav><div class="banner">Sale: all lamps half price until Sunday evening.</div>
    <article data-keep><h1>Lamp oil</h1><p>Old lamps burned many oils.</p><blockquote>Whale oil gave the cleanest light.</blockquote><p>Paraffin replaced it.</p>
    <p><a href="/w">Whales</a></p></article>
    <section class="comments"><article class="comment"><p>My grandfather still kept one of these lamps in his shed, and it worked.</p></article></section>
    <footer><p>Contact the editors by post.</p></footer></body>""",
    """<article data-keep><p>The ferry to the island runs every hour in summer and twice a day in winter, unless the wind turns north.</p></article>""",
    """<article data-keep><p>Rye likes poor soil.</p></article>""",
    """<article data-keep><p>Snow fell overnight.</p></article>""",
    """<nav><a href="/">Home</a></nav><article data-keep><h1>A walk to the mill</h1><p>The path to the mill crosses the stream four times, and only the last of the bridges has a rail to hold.</p><p>Wear boots.</p></article>""",
    """<main data-keep><p>The choir sings in the old foundry, because its iron roof carries the low voices further than any church does.</p><p>Doors open at six.</p><p>Entry is free.</p></main>""",
    """<body data-keep>A letter from the lighthouse keeper, found in a drawer after forty years, tells of the night when both lamps went out.</body>""",
    """<html><body><div data-keep>The old observatory opens its dome to visitors on the first clear evening of every month.</div></body></html>""",
    """<body><div><div><a href="/">Home</a></div><div><a href="/t">Trains</a></div><div><a href="/b">Buses</a></div></div>
    <div data-keep><p>The night train stops here twice a week, long after the last bus has left and the kiosk has closed its shutters.</p>
    <p>Bring a blanket.</p><p>In the morning the line follows the lake for an hour, and the dining car serves coffee on the sunny side.</p></div></body>""",
    """<body><div><a href="/">Home</a></div><div data-keep><p>A good knot holds under load and comes apart in cold fingers, which is why sailors learn only a few of them well.</p></div>
    <div><a href="/p">Privacy</a></div><div><a href="/c">Contact</a></div></body>""",
    """<nav><a href="/">Home</a></nav><article data-keep><h1>Maps of the marsh</h1><p>Three maps of the marsh survive, and no two of them agree on where the river met the sea in those years.</p>
    <ul><li><a href="/m1">The monks' map</a></li><li><a href="/m2">The map of the salt makers</a></li><li>A copy</li></ul><p>All three are on show until spring.</p></article>""",
    """<article data-keep><p>Two stalls on the square sell bread, and both claim that their oven is the older one of the town.</p>
    <ul><li><a href="/r">Rye loaf</a></li><li>Rolls</li><li><a href="/s">Seeded buns</a></li><li>Oat cakes with honey</li><li><a href="/w">White bread for toast</a></li>
    <li>Scones</li><li><a href="/p">Plum cake from the north</a></li><li>Tarts</li><li><a href="/n">Nut bread, baked on Fridays only</a></li><li>Rusks</li></ul></article>""",
    """<article data-keep><p><a href="/s">See the plan</a></p><p>Ask inside.</p></article>""",
    """<main data-keep><h2>Short notes</h2><p>The clock tower is closed.</p><p><a href="/k">Keys are at the bakery</a></p></main>""",
)
