"""Test readers against hand-built files, and writers by parsing their raw output."""

import json
import struct
import zlib
from io import BytesIO
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from fieldtrace.operators.catalog import BAND_PATHS
from fieldtrace.operators.regrid import explode_chip_pixels
from fieldtrace.plans import stored_cube
from fieldtrace.session import create_local_dataframe
from fieldtrace.settings import DEFAULTS
from fieldtrace.sources import netcdf
from fieldtrace.sources.delimited import read_code_list, write_delimited
from fieldtrace.sources.files import open_file
from fieldtrace.sources.geojson import write_features
from fieldtrace.sources.geotiff import WINDOW, Raster, read_chips
from fieldtrace.sources.tables import read_table
from tests import geodesy
from tests.builders import (
    DATES,
    X0,
    Y0,
    add_rows,
    items,
    collect_as_dict,
    make_parcel,
    make_rectangle,
    make_zone,
)


def test_reads_code_list_from_spreadsheet_csv_export(spark, tmp_path):
    records = ['x;"Blé ""dur""; hiver";BDH', "x; Orge ;007", "x;;NA", 'x;"";#']
    text = "".join(f"{line}\r\n" for line in ["Famille;Libellé;Code", *records])
    (tmp_path / "codes.csv").write_bytes(text.encode("utf-8-sig"))
    labels = collect_as_dict(
        read_code_list(spark, str(tmp_path / "codes.csv")),
        "code_cultu",
        "culture_label",
    )
    assert labels == {"BDH": 'Blé "dur"; hiver', "007": " Orge ", "NA": None, "#": None}

    (tmp_path / "other.csv").write_text("Code;Nom\nA;B\n")
    with pytest.raises(ValueError, match="Libellé"):
        read_code_list(spark, str(tmp_path / "other.csv"))


def test_delimited_text_round_trips_special_characters(spark, tmp_path):
    labels = [
        "two\nlines",
        "a\r\nb",
        "a\rb",
        '"',
        '""',
        ";",
        " ",
        "back\\slash\\",
        '\\"',
        "null",
        "Œ" * 9000,
    ]
    records = [(f" {i}", label) for i, label in enumerate([*labels, None])] + [
        ("", "no code")
    ]
    write_delimited(
        create_local_dataframe(spark, records, "Code string, `Libellé` string"),
        str(tmp_path / "out"),
    )
    assert sorted(read_code_list(spark, str(tmp_path / "out")).collect()) == sorted(
        records
    )


def write_tiff(
    path: Path, values, west, north, pixel_m, order="<", tile=None, deflate=False
) -> None:
    """Write a GeoTIFF with square tiles of side `tile`, or five-row strips if `tile` is unset.

    With `deflate`, apply the horizontal differencing predictor before compressing each block.
    """
    height, width = (tile, tile) if tile else (5, values.shape[1])
    body, offsets, sizes = bytes(8), [], []
    for top, left in product(
        range(0, values.shape[0], height), range(0, values.shape[1], width)
    ):
        block = values[top : top + height, left : left + width]
        if tile:
            block = np.pad(
                block, ((0, height - block.shape[0]), (0, width - block.shape[1]))
            )
        if deflate:
            block = np.diff(block.astype(int), axis=1, prepend=0)
        data = block.astype(values.dtype.newbyteorder(order)).tobytes()
        data = zlib.compress(data) if deflate else data
        offsets.append(len(body))
        sizes.append(len(data) if block.any() else 0)
        body += data
    layout = {322: [width], 323: [height], 324: offsets, 325: sizes}
    layout = layout if tile else {273: offsets, 278: [height], 279: sizes}
    fields = {
        **{tag: (4, "I", tag_values) for tag, tag_values in layout.items()},
        256: (3, "H", [values.shape[1]]),
        257: (4, "I", [values.shape[0]]),
        258: (3, "H", [8 * values.itemsize]),
        259: (3, "H", [8 if deflate else 1]),
        305: (2, "B", b"made up\0"),
        317: (3, "H", [2 if deflate else 1]),
        33550: (12, "d", [pixel_m, pixel_m, 0]),
        33922: (12, "d", [0, 0, 0, west, north, 0]),
        34735: (3, "H", [1, 1, 0, 1, 3072, 0, 1, 32631]),
    }
    directory = struct.pack(f"{order}H", len(fields))
    for tag, (field_type, format_char, tag_values) in sorted(fields.items()):
        data = struct.pack(f"{order}{len(tag_values)}{format_char}", *tag_values)
        if len(data) > 4:
            body, data = body + data, struct.pack(f"{order}I", len(body))
        directory += struct.pack(
            f"{order}HHI4s", tag, field_type, len(tag_values), data
        )
    header = struct.pack(
        f"{order}2sHI", b"II" if order == "<" else b"MM", 42, len(body)
    )
    path.write_bytes(header + body[8:] + directory + bytes(4))


def test_reads_windows_from_tiled_and_striped_rasters(spark, tmp_path):
    rng = np.random.default_rng(13)
    paths = [tmp_path / f"band {i}.tif" for i in range(3)]
    red, infrared = rng.integers(0, 65536, (2, 46, 70)).astype(np.uint16)
    classes = rng.integers(0, 12, (23, 35)).astype(np.uint8)
    red[16:32, 16:32] = 0
    write_tiff(paths[0], red, 1000, 9000, 10, tile=16, deflate=True)
    write_tiff(paths[1], infrared, 1000, 9000, 10, order=">", deflate=True)
    write_tiff(paths[2], classes, 1000, 9000, 20, tile=32)
    # Each case is (window bounds, expected pixel columns, expected pixel rows).
    windows = [
        ((None, None, None, None), range(70), range(46)),
        ((1155, 8705, 1321, 8900), range(14, 34), range(10, 30)),
        ((0, 0, 1010, 8560), range(2), range(44, 46)),
        ((5000, 0, 6000, 9000), range(0), range(0)),
    ]
    ddl = ", ".join(
        ["no int", *(f"{n} string" for n in BAND_PATHS), *(f"{n} int" for n in WINDOW)]
    )
    requests = [
        (i, *map(str, paths), *window) for i, (window, _, _) in enumerate(windows)
    ]

    pixels = explode_chip_pixels(
        read_chips(create_local_dataframe(spark, requests, ddl), chip_pixels=24)
    )
    assert collect_as_dict(pixels, "no easting northing", "epsg b04 b08 scl") == {
        (i, 1005 + 10 * x, 8995 - 10 * y): (
            32631,
            red[y, x],
            infrared[y, x],
            classes[y // 2, x // 2],
        )
        for i, (_, columns, rows) in enumerate(windows)
        for x, y in product(columns, rows)
    }
    paths[1].write_text("not an image")
    with pytest.raises(Exception, match="no classic TIFF"):
        read_chips(create_local_dataframe(spark, requests, ddl)).collect()


def test_window_reads_share_a_bounded_tile_cache(tmp_path, monkeypatch):
    path = tmp_path / "band.tif"
    values = np.arange(1, 4097, dtype="u2").reshape(64, 64)
    write_tiff(path, values, 0, 640, 10, tile=16, deflate=True)
    calls, decompress = [], zlib.decompress
    monkeypatch.setattr(
        zlib, "decompress", lambda data: calls.append(data) or decompress(data)
    )
    with open_file(str(path)) as source:
        raster = Raster(source, str(path))
        for column in range(12):
            actual = raster.window(10 * column, 640, 40, 40)
            np.testing.assert_array_equal(actual, values[:4, column : column + 4])
        assert len(calls) == 1

        monkeypatch.setattr("fieldtrace.sources.geotiff.KEPT_PIXELS", 2 * 16**2)
        np.testing.assert_array_equal(raster.window(0, 640, 640, 640), values)
        assert len(raster.blocks) == 3


def test_trimming_preserves_all_valid_pixels(spark, tmp_path):
    red = np.zeros((40, 60), np.uint16)
    paths = [tmp_path / f"{i}.tif" for i in range(3)]
    red[5:8, 19:23] = np.arange(1, 13).reshape(3, 4)
    classes = np.arange(600, dtype=np.uint16).reshape(20, 30)
    for path, values, pixel_m in zip(paths, (red, red, classes), (10, 10, 20)):
        write_tiff(path, values, 0, 400, pixel_m, tile=16)
    ddl = ", ".join(f"{name} string" for name in BAND_PATHS)
    chips = read_chips(
        create_local_dataframe(spark, [map(str, paths)], ddl), chip_pixels=20, trim=True
    )
    assert collect_as_dict(
        explode_chip_pixels(chips), "easting northing", "b04 scl"
    ) == {
        (5 + 10 * x, 395 - 10 * y): (red[y, x], classes[y // 2, x // 2])
        for x, y in product(range(18, 24), range(4, 8))
    }


def test_geojson_rings_use_degrees_and_standard_winding_order(
    spark, data_dir, tmp_path
):
    exterior = make_rectangle(0, 0, 100, 100)
    hole = make_rectangle(10, 10, 20, 20)
    parcels = [
        make_parcel(1, exterior[::-1], hole),
        make_parcel(2, exterior),
        make_parcel(3, [], code_cultu=None),
    ]
    add_rows(data_dir, parcels=parcels)
    write_features(read_table(spark, data_dir, "parcels"), str(tmp_path / "layer"))

    (part_file,) = (tmp_path / "layer").glob("*.json")
    with_hole, simple, malformed = map(json.loads, part_file.read_text().splitlines())
    for feature, rings in ((with_hole, [exterior, hole[::-1]]), (simple, [exterior])):
        expected = [
            [geodesy.grid_to_degrees(**point) for point in points] for points in rings
        ]
        np.testing.assert_allclose(
            feature["geometry"]["coordinates"], expected, atol=1e-7, rtol=0
        )
    properties = {"id_parcel": 3, "fid": 3, "code_cultu": None, "surf_parc": 1.0}
    assert malformed == {"type": "Feature", "geometry": None, "properties": properties}


def read_netcdf(path: Path) -> dict[str, tuple[np.ndarray, dict]]:
    content = path.read_bytes()
    stream = BytesIO(content)
    dtypes = {2: "S1", 4: ">i4", 5: ">f4", 6: ">f8"}

    def read_int() -> int:
        return int.from_bytes(stream.read(4))

    def read_values(nc_type: int):
        size = read_int() * np.dtype(dtypes[nc_type]).itemsize
        data = stream.read((size + 3) // 4 * 4)[:size]
        return (
            data.decode()
            if nc_type == 2
            else np.frombuffer(data, dtypes[nc_type]).tolist()
        )

    def read_list_header(tag: int) -> range:
        assert read_int() == tag
        return range(read_int())

    def read_attributes() -> dict:
        return {read_values(2): read_values(read_int()) for _ in read_list_header(12)}

    assert stream.read(8) == b"CDF\x01\0\0\0\0"
    dim_sizes = [(read_values(2), read_int())[1] for _ in read_list_header(10)]
    assert read_attributes()["Conventions"].startswith("CF")
    variables = {}
    for _ in read_list_header(11):
        name = read_values(2)
        shape = [dim_sizes[read_int()] for _ in range(read_int())]
        attrs = read_attributes()
        nc_type, size, offset = read_int(), read_int(), read_int()
        variables[name] = (
            np.frombuffer(content[offset : offset + size], dtypes[nc_type]).reshape(
                shape
            ),
            attrs,
        )
    return variables


def test_netcdf_export_writes_values_at_correct_coordinates_and_times(
    spark, data_dir, tmp_path
):
    add_rows(data_dir, zones=[make_zone(x=50, y=50, half=48)])
    cells = [
        (0, 0, 0, 0.25),
        (9, 9, 20, -1.0),
        (9, 0, 3, 0.0),
        (5, 5, 3, 0.5),
        (5, 5, 4, 0.75),
    ]
    rows = [
        (1, X0 // 10 + x, Y0 // 10 + y, DATES[period], ndvi)
        for x, y, period, ndvi in cells
    ]
    cube = create_local_dataframe(
        spark,
        rows,
        "zone_id bigint, cell_x int, cell_y int, period_start date, ndvi double",
    )
    zones = read_table(spark, data_dir, "zones")
    files = netcdf.write_cube(
        cube, zones, str(tmp_path), DEFAULTS.season, tile_cells=4
    ).collect()

    actual = set()
    for file in files:
        variables = read_netcdf(tmp_path / file.file_name)
        (ndvi, attrs), (days, _), (y, _), (x, _) = map(
            variables.get, ("ndvi", "time", "y", "x")
        )
        assert ndvi.shape == (len(DATES), file.n_rows, file.n_cols)
        assert variables[attrs["grid_mapping"]][1]["standard_parallel"] == [44, 49]
        for period, row, column in np.argwhere(~np.isnan(ndvi)):
            actual.add((x[column], y[row], days[period], ndvi[period, row, column]))
    assert actual == {
        (X0 + 10 * x + 5, Y0 + 10 * y + 5, 15 * period, v) for x, y, period, v in cells
    }
    sizes = sorted((file.n_cols, file.n_rows) for file in files)
    assert sizes == sorted(product((4, 4, 2), repeat=2))
