"""Six synthetic sales records with holiday and weather data, small enough to verify results by hand."""

from __future__ import annotations

from pathlib import Path

from tests.support import write_files

_ALPHA_STORE_FIELDS = "10,Alpha,1 Main St,Bree,50010,POINT (-93.61 42.02),85"
_VODKA_ITEM_FIELDS = "260,Acme,100,Clear Vodka,12,750,5.00,7.50"

SALES = f"""\
INV-1,4/7/16,{_ALPHA_STORE_FIELDS},VALE,1,American Vodkas,{_VODKA_ITEM_FIELDS},12,90.00,9.00,2.38
INV-2,05/07/2016,{_ALPHA_STORE_FIELDS},Vale,1,American Vodka,{_VODKA_ITEM_FIELDS},6,45.00,4.50,1.19
INV-3,25/12/16,11,Beta,2 Oak St,Fen,51201,,71,O'VARN,2,Cocktails /RTD,300,Bolt,200,Lime Mix,6,1750,6,9,4,36,7,1.85
INV-4,26/12/16,12,Gamma,3 Elm St,Weir,507-1,POINT (-92.34 42.49),7,BLACK MOOR,2,Cocktails / RTD,\
300,Bolt,200,Lime Mix,12,1750,6,9,1,9,1.75,0.46
,1/1/16,13,Delta,4 Ash St,Bree,50010,unknown,,,,,260,Acme,300,Dark Rum,12,1000,8.00,12.00,2,24.00,2.00,0.53
INV-6,31/2/16,{_ALPHA_STORE_FIELDS},VALE,1,American Vodka,{_VODKA_ITEM_FIELDS},1,7.50,0.75,0.20
"""

HOLIDAYS = """[
  {"Date": "1/1/16", "Holiday": "First Day"},
  {"Date": "4/7/16", "Holiday": "Summer Day"},
  {"Date": "4/7/16", "Holiday": "Summer Day"},
  {"Date": "26/12/16", "Holiday": "Winter Day"},
  {"Date": "25/12/66", "Holiday": "Winter Day"}
]"""

WEATHER = """\
County,State,Average Temperature,Latitude (generated),Longitude (generated),Year,Month
Vale,Westmark,74.5,42.0,-93.5,2016,7
Ovarn,Westmark,20.5,43.1,-95.6,2016,12
Black Moor,Westmark,23.5,42.5,-92.3,2016,12
"""

ROW_COUNTS = {
    "items": 4,
    "vendors": 2,
    "counties": 4,
    "stores": 4,
    "time": 6,
    "liquor_sales": 6,
}


def write_sources(base_dir: Path, sales: str = SALES) -> tuple[str, str, str]:
    """Write the sales, holiday and weather source files and return their directories."""
    base_dir.mkdir(exist_ok=True)
    return (
        write_files(base_dir / "sales", {"sales.csv": sales}),
        write_files(base_dir / "holidays", {"holidays.json": HOLIDAYS}),
        write_files(base_dir / "weather", {"2016.csv": WEATHER}),
    )
