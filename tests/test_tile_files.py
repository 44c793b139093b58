"""Binary raster files through a caller's decoder."""

from __future__ import annotations

import json

import numpy as np

from rillflow.sources import terrain


def test_files_become_cells_and_bad_ones_are_listed(spark, tmp_path):
    def decode(content: bytes) -> terrain.RasterTile:
        """The test's own format: JSON with null for missing values."""
        head = json.loads(content)
        return terrain.RasterTile(head["grid"], head["layer"], *head["at"], np.array(head["values"], float))

    files = {"a": {"grid": "g", "layer": "dem", "at": [0, 0], "values": [[1.5, None], [None, 4.0]]},
             "b": {"grid": "g", "layer": "width", "at": [1, 0], "values": [[0.1], [0.2]]},
             "empty": {"grid": "g", "layer": "dem", "at": [9, 9], "values": [[None]]}}
    for name, body in files.items():
        (tmp_path / f"{name}.tile").write_text(json.dumps(body))
    (tmp_path / "cut.tile").write_text('{"grid": "g", ')
    decoded = terrain.decode_tile_files(spark.read.format("binaryFile").load(str(tmp_path)), decode)
    cells = terrain.tile_file_cells(decoded, ("dem", "width")).collect()
    assert sorted(map(tuple, cells)) == [("g", 0, 0, 1.5, None), ("g", 1, 0, None, 0.1), ("g", 1, 1, 4.0, 0.2)]
    bad = terrain.rejected_tile_files(decoded).collect()
    assert [r["path"].rsplit("/", 1)[1] for r in bad] == ["cut.tile"] and "JSONDecodeError" in bad[0]["reason"]
