"""Plain-Python versions of feed-date parsing and sequential loading, written
straight from the rules they implement, to check the Spark plans against."""

import datetime as dt
import re

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
ZONES = {"gmt": 0, "ut": 0, "utc": 0, "z": 0, "est": -5, "edt": -4, "cst": -6, "cdt": -5,
         "mst": -7, "mdt": -6, "pst": -8, "pdt": -7}
RFC = re.compile(r"(?:(?:mon|tue|wed|thu|fri|sat|sun),\s*)?(\d{1,2})\s+([a-z]{3})\s+(\d{4}|\d{2})\s+"
                 r"(\d{2}):(\d{2})(?::(\d{2}))?\s+([+-]\d{4}|[a-z]+)")
ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})")


def parse_date(text):
    if text is None:
        return None
    s = re.sub(r"^\s+|\s+$", "", text)
    m = RFC.fullmatch(s.lower())
    try:
        if m:
            day, mon, year, hh, mm, ss, zone = m.groups()
            if mon not in MONTHS:
                return None
            year = int(year) + (2000 if len(year) == 2 else 0)
            if re.fullmatch(r"[+-]\d{4}", zone):
                off = (1 if zone[0] == "+" else -1) * (int(zone[1:3]) * 60 + int(zone[3:5]))
            elif zone in ZONES:
                off = ZONES[zone] * 60
            else:
                return None
            local = dt.datetime(year, MONTHS.index(mon) + 1, int(day), int(hh), int(mm), int(ss or 0))
            return local - dt.timedelta(minutes=off)
        m = ISO.fullmatch(s)
        if m:
            y, mo, d, hh, mm, ss, zone = m.groups()
            off = 0 if zone == "Z" else (1 if zone[0] == "+" else -1) * (int(zone[1:3]) * 60 + int(zone[4:6]))
            return dt.datetime(int(y), int(mo), int(d), int(hh), int(mm), int(ss)) - dt.timedelta(minutes=off)
    except ValueError:
        return None
    return None


def source_name(url):
    return url.replace("https://", "").replace("www.", "").split(".")[0]


def load_sequentially(entries, news, sources, categories, fetched):
    """Apply runs one after another.  ``entries``: dicts with poll_id, source_url,
    pos, title, link, description, category, published; ``fetched``: (poll_id,
    url) pairs to register.  Returns (appended rows, sources, categories)."""
    src = {}
    for s in sources:
        if s["source_url"] is not None:
            src[s["source_url"]] = max(src.get(s["source_url"], -1), s["source_id"])
    srcs = list(sources)
    cats = {}
    for c in categories:
        if c["categ_name"] is not None:
            cats[c["categ_name"]] = max(cats.get(c["categ_name"], -1), c["categ_id"])
    catrows = list(categories)
    marks, seen = {}, set()
    for n in news:
        marks[n["source_id"]] = max(marks.get(n["source_id"], n["item_date"]), n["item_date"])
        if n["item_url"] is not None:
            seen.add((n["item_url"], n["item_date"]))
    next_src = max([s["source_id"] for s in sources] or [0]) + 1
    next_cat = max([c["categ_id"] for c in categories] or [0]) + 1
    for poll, url in sorted(set(fetched)):
        if url not in src:
            src[url] = next_src
            srcs.append({"source_id": next_src, "source_url": url, "source_name": source_name(url)})
            next_src += 1
    runs = {}
    for e in entries:
        runs.setdefault((e["poll_id"], e["source_url"]), {})[e["pos"]] = e
    appended = []
    for key in sorted(runs):
        sid = src[key[1]]
        mark = marks.get(sid)
        carry = None
        for pos in sorted(runs[key]):
            e = runs[key][pos]
            if e["category"]:
                carry = e["category"]
            d = parse_date(e["published"])
            if d is None:
                continue
            if mark is not None and d < mark:
                break
            cid = None
            if carry:
                if carry not in cats:
                    cats[carry] = next_cat
                    catrows.append({"categ_id": next_cat, "categ_group_id": None, "categ_name": carry})
                    next_cat += 1
                cid = cats[carry]
            if e["link"] is not None and (e["link"], d) in seen:
                continue
            if e["link"] is not None:
                seen.add((e["link"], d))
            marks[sid] = d if sid not in marks else max(marks[sid], d)
            appended.append({"order": (key[0], key[1], pos), "item_date": d, "item_title": e["title"],
                             "item_url": e["link"], "item_description": e["description"],
                             "source_id": sid, "categ_id": cid})
    return appended, srcs, catrows


def parse_document(body, error):
    """(status, entries) of one fetch with ElementTree; entries are dicts."""
    import xml.etree.ElementTree as ET
    if error is not None or body is None:
        return "fetch_error", []
    try:
        root = ET.fromstring(body.encode("utf-8"))
    except ET.ParseError:
        return "malformed", []
    tag = root.tag.split("}")[-1]

    def text(el):
        return None if el is None else (el.text or "")

    def child(el, name):
        for c in el:
            if c.tag.split("}")[-1] == name:
                return c
        return None

    def children(el, name):
        return [c for c in el if c.tag.split("}")[-1] == name]

    if tag == "rss":
        channel = child(root, "channel")
        items = [] if channel is None else children(channel, "item")
        return "rss", [{"title": text(child(i, "title")), "link": text(child(i, "link")),
                        "description": text(child(i, "description")),
                        "categories": [text(c) for c in children(i, "category")],
                        "published": text(child(i, "pubDate"))} for i in items]
    if tag == "feed":
        out = []
        for e in children(root, "entry"):
            links = [l for l in children(e, "link") if l.get("rel") in (None, "alternate")]
            out.append({"title": text(child(e, "title")), "link": links[0].get("href") if links else None,
                        "description": text(child(e, "summary")),
                        "categories": [c.get("term") for c in children(e, "category")],
                        "published": text(child(e, "published"))})
        return "atom", out
    return "not_feed", []
