"""Text and parsing expressions on small hand-made values, odd ones included."""

from __future__ import annotations

from tessera.functions.text import first_contained, first_like, map_values, parse_flag, replace_when_contains


def test_text_expressions(spark):
    df = spark.createDataFrame([("BOLSA PARCIAL 50%",), ("parcial e integral",), ("PARCIAL E INTEGRAL",), (None,),
                                ("Sim",), ("n",), ("Ensino a Distância",)], "v string")
    out = df.select(
        "v",
        first_contained("v", ["PARCIAL", "COMPLEMENTAR", "INTEGRAL"], "OUTROS").alias("kind"),
        first_like("v", [("%PARCIAL%", "P"), ("%INTEGRAL%", "I")], None).alias("like"),
        map_values("v", {"SIM": "yes", "N": "no"}, fold_case=True).alias("mapped"),
        parse_flag("v", ["SIM", "S"], ["NÃO", "N"]).alias("flag"),
        replace_when_contains("v", "Distância", "EAD").alias("mode")).collect()
    got = {r.v: r for r in out}
    assert got["BOLSA PARCIAL 50%"].kind == "PARCIAL" and got["parcial e integral"].kind == "OUTROS"
    assert got["PARCIAL E INTEGRAL"].like == "P" and got[None].kind == "OUTROS" and got[None].like is None
    assert got["Sim"].mapped == "yes" and got["Sim"].flag is True and got["n"].flag is False
    assert got["Ensino a Distância"].mode == "EAD" and got["Sim"].mode == "Sim"
