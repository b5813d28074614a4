"""A synthetic log whose expected reports are small enough to compute by hand."""

import datetime as dt

LOG = """\
SESSION_START 01.03.2021_23:50:00
QS Mon,_1_Mar_2021_23:51:00_+0300 {налог}
-7 LAW_9 LAW_10
DOC_OPEN 01.03.2021_23:52:00 -7 LAW_9
CARD_SEARCH_START 01.03.2021_23:55:00
$0 ACC_45616
$134 см АСС_45616
CARD_SEARCH_END
8 ACC_45616
DOC_OPEN 01.03.2021_23:56:00 8 ACC_45616
DOC_OPEN 02.03.2021_00:01:00 -7 LAW_9
DOC_OPEN 02.03.2021_00:02:00 -7 LAW_10
DOC_OPEN  -7 LAW_9
SESSION_END 02.03.2021_00:05:00
SESSION_START 02.03.2021_09:00:00
QS 02.03.2021_09:01:00 {rent}
DOC_OPEN 02.03.2021_09:02:00 -7 LAW_9
SESSION_END 02.03.2021_09:03:00
"""

EXPECTED_DAILY_OPENS = [
    (dt.date(2021, 3, 1), "LAW_9", 2),
    (dt.date(2021, 3, 2), "LAW_10", 1),
    (dt.date(2021, 3, 2), "LAW_9", 1),
]
EXPECTED_CARD_MATCHES = [
    ("$0", "latin", 1),
    ("$134", "cyrillic", 1),
    ("total", "total", 2),
]
EXPECTED_ERRORS = {"QuickSearch_MissingResults": 1, "total": 1}
