"""The page reader closes omitted tags, skips comments and decodes references."""

from courtline.functions import html as H


def table(root, ident):
    """The first table with an id."""
    return H.read_table(next(t for t in H.tables(root) if t.id == ident))


def test_unclosed_cells_and_rows_are_closed():
    root = H.parse("<table id='t'><tr><td>1<td>2<tr><td>3<td>4</table>")
    assert table(root, "t").body == [["1", "2"], ["3", "4"]]


def test_comments_hold_no_links_or_tables():
    page = "<!-- <table id='line_score'><tr><td>old</td></tr></table> <a href='/x'>x</a> -->" \
           "<table id='line_score'><tbody><tr><td>new</td></tr></tbody></table><a href='/y'>y</a>"
    root = H.parse(page)
    assert [a.attrs["href"] for a in H.links(root)] == ["/y"]
    assert table(root, "line_score").body == [["new"]]


def test_character_references_in_href_are_decoded_and_case_kept():
    root = H.parse('<A HREF="/boxscores/index.fcgi?month=10&amp;day=27">d</A><a>no href</a><a href="/Box.HTML">b</a>')
    assert [a.attrs["href"] for a in H.links(root)] == ["/boxscores/index.fcgi?month=10&day=27", "/Box.HTML"]


def test_first_filter_inside_content_scopes_links():
    page = (
        "<a href='/out'>o</a><div id='content'><div class='Filter other'><a href='/in1'>1</a>"
        "<p>unclosed <a href='/in2'>2</a></div><div class='filter'><a href='/second'>s</a></div>"
        "<a href='/content-only'>c</a></div>"
    )
    root = H.parse(page)
    scopes = H.link_scopes(root)
    inside = [a.attrs["href"] for a in H.links(root) if id(a) in scopes.filter]
    assert inside == ["/in1", "/in2"]


def test_decoration_rows_dropped_and_spans_filled():
    page = (
        "<table id='box-AAA-game-basic'><thead><tr class='over_header'><th colspan=3>Basic</th></tr>"
        "<tr><th>Starters</th><th>MP</th><th>PTS</th></tr></thead><tbody>"
        "<tr><th>P1</th><td>34:12</td><td>58</td></tr>"
        "<tr class='THEAD'><th>Reserves</th><th>MP</th><th>PTS</th></tr>"
        "<tr><th>P3</th><td colspan=2>Did Not Play</td></tr></tbody>"
        "<tfoot><tr><th>Team Totals</th><td>240</td><td>98</td></tr></tfoot></table>"
    )
    t = table(H.parse(page), "box-AAA-game-basic")
    assert t.header == ["Starters", "MP", "PTS"]
    assert t.body == [["P1", "34:12", "58"], ["P3", "Did Not Play", "Did Not Play"]]
    assert t.footer == [["Team Totals", "240", "98"]]


def test_only_the_first_row_of_the_head_is_the_header():
    page = "<table id='x'><thead><tr><th>a</th></tr><tr><th>b</th></tr></thead><tr><th>c</th></tr></table><table></table>"
    with_head, empty = map(H.read_table, H.tables(H.parse(page)))
    assert with_head.header == ["a"] and with_head.body == [["c"]]
    assert (empty.header, empty.body, empty.footer) == ([], [], [])


def test_rowspan_copies_down_and_hidden_cells_skipped():
    page = "<table id='x'><tr><td rowspan=2>a</td><td>b</td><td style='display: none'>h</td></tr><tr><td>c</td></tr></table>"
    t = H.read_table(H.parse(page).children[0])
    assert t.body == [["a", "b"], ["a", "c"]]


def test_cell_texts_are_trimmed_at_both_ends_only():
    root = H.parse("<table id='t'><tr><td>  x \n\n y </td><td> </td></tr></table><table id='t'><tr><td>later</td></tr></table>")
    assert [H.read_table(t).body for t in H.tables(root)] == [[["x \n\n y", ""]], [["later"]]]


def test_end_tag_outside_cell_scope_is_ignored():
    page = "<div id='outer'><table id='t'><tr><td>1</div><td>2</td></tr></table><a href='/after'>a</a></div>"
    root = H.parse(page)
    assert table(root, "t").body == [["1", "2"]]
    outer = H.first_by_id(root, "outer")
    assert [a.attrs["href"] for a in H.links(outer)] == ["/after"]


def test_references_in_attributes_count_only_if_whole():
    root = H.parse('<a href="?day=1&region=2&copy=3&amp;x=&lt;&#65;&copy&regular">x</a>')
    assert [a.attrs["href"] for a in H.links(root)] == ["?day=1&region=2&copy=3&x=<A©&regular"]


def test_slash_at_the_end_of_a_tag_closes_nothing():
    root = H.parse("<div id=content><div class=filter/><div class='filter'/><a href=/foo/>f</a></div></div>")
    assert [a.attrs["href"] for a in H.links(root)] == ["/foo/"]
    assert len(H.link_scopes(root).filter) == 1


def test_textarea_holds_text_and_no_links():
    root = H.parse("<textarea><a href='/no'>no</a></textarea><a href='/yes'>yes</a>")
    assert [a.attrs["href"] for a in H.links(root)] == ["/yes"]


def test_quote_inside_an_unquoted_value_opens_nothing():
    root = H.parse("<p title=Bob's>One <a href='/1'>1</a><p class = \"a>b\" lang='>'>Ann's <a href=/2>2</a>")
    assert [a.attrs["href"] for a in H.links(root)] == ["/1", "/2"]
    assert [e.attrs for e in root.iter() if e.tag == "p"] == [{"title": "Bob's"}, {"class": "a>b", "lang": ">"}]


def test_title_frames_and_templates_hold_no_links():
    inert = "".join(f"<{t}><a href='/{t}'>x</a></{t}>" for t in ("title", "iframe", "template"))
    root = H.parse(f"{inert}<div id=d><template><table id=t></table></template><a href='/yes'>y</a></div><a href='/after'>z</a>")
    assert [a.attrs["href"] for a in H.links(root)] == ["/yes", "/after"] and not H.tables(root)
    assert [a.attrs["href"] for a in H.links(H.first_by_id(root, "d"))] == ["/yes"]


def test_neighbouring_plain_cells_are_read_as_one_run():
    cells = "<th>5th></th><td> 1 </td><td>2<td></td><td>.5"
    root = H.parse(f"<table id='t'><tbody><tr>{cells}</tr><tr><td>a</th><td>b &amp; c<td colspan=2>d</tr></table>{cells}")
    assert table(root, "t").body == [["5th>", "1", "2", "", ".5"], ["a", "b & c", "d", "d"]]
    row = next(e for e in root.iter() if e.tag == "tr")
    assert len(row.children) == 1 and [c.text() for c in H.cells(row)] == ["5th>", " 1 ", "2", "", ".5"]


def test_plain_tables_are_read_without_a_tree():
    head = '<thead><tr class="over_header"><th colspan="3">Box</th></tr><tr><th scope="col">Starters</th><th>MP</th><th>PTS</th></tr></thead>'
    rows = (
        '<tr><th scope="row"><a href="/p/1">Ann &amp; Bo</a></th><td>31:05<td> 12 </td></tr>'
        '<tr class="thead"><th>Reserves</th><th>MP</th><th>PTS</th></tr>'
        '<tr><th><a href="/p/2">Cy</a></th><td colspan="2">Did Not Play</td></tr>'
    )
    start, foot = '<table id="t"><caption>c</caption>', "<tfoot><tr><th>Totals</th><td>240</td><td><strong>99</strong></td></tr></tfoot></table>"
    plain = f"{start}{head}<tbody>{rows}</tbody>{foot}"
    root = H.parse(f'{plain}<a href="/after">z</a>', plain_tables=True)
    assert [e.tag for e in root.iter()] == ["#root", "table", "a"]
    assert [a.attrs["href"] for a in H.links(root)] == ["/p/1", "/p/2", "/after"]
    t = table(root, "t")
    assert t.header == ["Starters", "MP", "PTS"] and t.footer == [["Totals", "240", "99"]]
    assert t.body == [["Ann & Bo", "31:05", "12"], ["Cy", "Did Not Play", "Did Not Play"]]
    # Whatever isn't plain is read from the tree, with the same result.
    odd = ["<!-- </tbody> -->", "<tr><td>open", '<tr style="display:none"><td>x</td></tr>', '<tr id="r"><td rowspan="2">y</td></tr>', "<tr><td><table><tr><td>in</table></td></tr>"]
    for page in [plain, *[f"{start}{head}<tbody>{more}{rows}</tbody>{foot}" for more in odd]]:
        trees = [H.parse(page, plain_tables=p) for p in (False, True)]
        tables, links = zip(*[([H.read_table(e) for e in H.tables(r)], [a.attrs["href"] for a in H.links(r)]) for r in trees])
        assert tables[0] == tables[1] and links[0] == links[1]
