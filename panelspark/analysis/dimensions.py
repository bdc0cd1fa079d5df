"""Literacy reporting dimensions, defined as SQL expressions that assign each row to a group."""

from panelspark.functions.expressions import network_name, region

TOTAL = {"total": "'all'"}
REGION_DIMENSION = {"regiao": f"coalesce({region()}, 'none')"}
STATE_DIMENSION = {"uf": "id_uf"}
NETWORK_DIMENSION = {"rede": network_name()}

# Emit each row twice: once for its state and once for the national total.
STATE_ROLLUP_EXPR = "explode(array(string(id_uf), 'all')) AS state"
