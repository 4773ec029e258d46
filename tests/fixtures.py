"""Small hand-written inputs. All rows are made up for the tests.

The code table reproduces the real file's hazards: unpadded codes, a code
ending in a letter, a quoted detail holding a comma, trailing spaces, a code
repeated on a later line and a short line.
"""

from __future__ import annotations

import os

CODE_FILE = """IUCR,PRIMARY DESCRIPTION,SECONDARY DESCRIPTION,INDEX CODE
110,HOMICIDE,a,I
141,HOMICIDE,b,N
041A,BATTERY,c,I
486,BATTERY,d,N
820,THEFT,e,N
820,THEFT,f,I
915,MOTOR VEHICLE THEFT,"g, h",I
4389,OTHER OFFENSE ,i ,N
77,SHORT
"""

# (line_no, iucr, primary, secondary, index) as a CSV reader yields the lines above.
CODE_ROWS = [
    (2, "110", "HOMICIDE", "a", "I"),
    (3, "141", "HOMICIDE", "b", "N"),
    (4, "041A", "BATTERY", "c", "I"),
    (5, "486", "BATTERY", "d", "N"),
    (6, "820", "THEFT", "e", "N"),
    (7, "820", "THEFT", "f", "I"),
    (8, "915", "MOTOR VEHICLE THEFT", "g, h", "I"),
    (9, "4389", "OTHER OFFENSE ", "i ", "N"),
    (10, "77", "SHORT", None, None),
]

EXPORT_FILE = """ID,Date,IUCR,Arrest,Domestic,District,ComArea,Latitude,Longitude
1,2023-01-13T10:00:00.000Z,0110,True,False,1,32,41.88,-87.63
2,2023-01-14T10:00:00.000Z,0110,False,True,1,32,,
3,2023-01-15T10:00:00.000Z,0141,False,False,1,32,90.0,-180.0
4,2023-01-16T10:00:00.000Z,0486,True,True,12,28,41.87,-87.66
5,2023-01-17T10:00:00.000Z,041A,False,False,12,28,41.87,-87.66
6,2023-01-18T10:00:00.000Z,0915,False,False,5,49,41.70,-87.62
7,2023-01-18T23:59:59.999Z,110,False,False,5,49,41.70,-87.62
8,2023-01-19T00:00:00.000Z,0820,False,False,5,49,41.70,-87.62
9,2023-01-25T10:00:00.000Z,0110,True,False,1,32,41.88,-87.63
10,2023-02-03T10:00:00.000Z,0141,False,False,1,32,41.88,-87.63
11,2023-03-30T10:00:00.000Z,9999,False,False,7,67,41.77,-87.66
,2023-03-30T11:00:00.000Z,0110,False,False,7,67,41.77,-87.66
13,,0110,False,False,7,67,41.77,-87.66
14,2023-03-30T12:00:00.000Z,0110,False,False,7,67,91.0,-87.66
15,2023-03-30T13:00:00.000Z,0110,False,False,7,67,41.77,-181.0
16,2023-03-30T14:00:00.000Z,0110,False,False,7,67,abc,-87.66
"""


def write_export_folder(folder: str) -> str:
    """The export folder: one incident file plus files the scan must ignore."""
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-00000.csv"), "w") as f:
        f.write(EXPORT_FILE)
    with open(os.path.join(folder, "part-IUCR.csv"), "w") as f:
        f.write(CODE_FILE)
    with open(os.path.join(folder, "_SUCCESS"), "w") as f:
        f.write("")
    with open(os.path.join(folder, ".part-00000.csv.crc"), "w") as f:
        f.write("crc")
    return folder


def write_code_file(folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "codes.csv")
    with open(path, "w") as f:
        f.write(CODE_FILE)
    return path
