"""Explicit schemas of every table the package reads or writes.

All registry codes stay strings: keys, postcodes and house numbers carry
leading zeros and letters, so nothing is ever inferred.
"""

from pyspark.sql import types as T

S, L, I, D, TS, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.TimestampType(), T.BooleanType())


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Positional layout of an establishment record (30 fields).
ESTABLISHMENT_FIELDS = [
    "cnpj_basico", "cnpj_ordem", "cnpj_dv", "matriz_filial", "nome_fantasia",
    "situacao_cadastral", "data_situacao_cadastral", "motivo_situacao_cadastral",
    "nome_cidade_exterior", "pais", "data_inicio_atividade", "cnae_principal",
    "cnae_secundaria", "tipo_logradouro", "logradouro", "numero", "complemento",
    "bairro", "cep", "uf", "municipio", "ddd1", "telefone1", "ddd2", "telefone2",
    "ddd_fax", "fax", "email", "situacao_especial", "data_situacao_especial",
]
# Positional layout of a company record (7 fields).
COMPANY_FIELDS = [
    "cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_responsavel",
    "capital_social", "porte", "ente_federativo",
]
# Two-field code tables (municipalities, activities).
CODE_FIELDS = ["codigo", "descricao"]

LINEAGE = [("release", S), ("file_name", S), ("record_no", L), ("n_fields", I)]

ESTABLISHMENT_RECORDS = struct(*LINEAGE, *[(f, S) for f in ESTABLISHMENT_FIELDS])
COMPANY_RECORDS = struct(*LINEAGE, *[(f, S) for f in COMPANY_FIELDS])
MUNICIPALITY_CODES = struct(("codigo", S), ("descricao", S), ("record_no", L))
ACTIVITY_CODES = struct(("codigo", S), ("descricao", S), ("record_no", L))

# The curated extract, in export order.
EXTRACT_COLUMNS = [
    "cnpj", "razao_social", "nome_fantasia", "cnae_principal", "descricao_cnae",
    "cidade", "uf", "bairro", "logradouro", "numero", "cep", "telefone", "email",
    "latitude", "longitude",
]
EXTRACT = struct(*[(c, D if c in ("latitude", "longitude") else S) for c in EXTRACT_COLUMNS])

PROVENANCE_COLUMNS = ["geocoding_nivel", "geocoding_origem", "geocoding_atualizado_em"]
REGISTRY_COLUMNS = ["id", *EXTRACT_COLUMNS, *PROVENANCE_COLUMNS]
REGISTRY = struct(("id", L), *[(f.name, f.dataType) for f in EXTRACT.fields],
                  ("geocoding_nivel", S), ("geocoding_origem", S),
                  ("geocoding_atualizado_em", TS))

# Columns of a geocoding work item (pending sample).
SAMPLE_COLUMNS = ["id", "cnpj", "cidade", "uf", "bairro", "logradouro", "numero", "cep"]

GEOCODE_CACHE = struct(("cache_key", S), ("value_json", S))
PROVIDER_RESPONSES = struct(("response_id", L), ("provider", S), ("request_key", S),
                            ("step", I), ("http_status", I), ("body", S), ("received_at", TS))
GAZETTEER = struct(("place_id", L), ("kind", S), ("cidade", S), ("uf", S), ("nome", S),
                   ("bairro", S), ("cep", S), ("latitude", D), ("longitude", D))
SEARCH_REQUESTS = struct(("request_id", L), ("cidade", S), ("uf", S), ("term", S), ("km", D),
                         ("limit_rows", I), ("contact", S), ("q", S), ("latitude", D),
                         ("longitude", D), ("requested_at", TS))
CITY_CENTRES = struct(("cidade", S), ("uf", S), ("latitude", D), ("longitude", D))
LANDING_FILES = struct(("path", S), ("length", L), ("modified_at", TS), ("magic", S))
LANDING_ARCHIVES = struct(("path", S), ("content", T.BinaryType()))

# A geocoding request: its ladder step and either free text q or structured fields.
REQUEST_COLUMNS = ["step", "street", "city", "state", "country", "postalcode", "q"]

# Parsed cache entry.
CACHE_ENTRY = struct(("cache_key", S), ("status", S), ("latitude", D), ("longitude", D),
                     ("value_json", S))

TABLE_SCHEMAS = {
    "establishment_records": ESTABLISHMENT_RECORDS,
    "company_records": COMPANY_RECORDS,
    "municipality_codes": MUNICIPALITY_CODES,
    "activity_codes": ACTIVITY_CODES,
    "registry": REGISTRY,
    "geocode_cache": GEOCODE_CACHE,
    "provider_responses": PROVIDER_RESPONSES,
    "gazetteer": GAZETTEER,
    "search_requests": SEARCH_REQUESTS,
    "city_centres": CITY_CENTRES,
    "landing_files": LANDING_FILES,
    "landing_archives": LANDING_ARCHIVES,
}
