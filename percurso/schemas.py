"""Table names, column names and the declared layer schemas."""

from __future__ import annotations

# Load columns that lead every raw table.
LOAD_COLUMNS = ("ordem_carga", "arquivo", "carga_ts")

KEY = "identificador_do_processo_de_viagem"

# Raw data columns, in file order, named by the folded CSV header.
RAW_COLUMNS = {
    "raw_viagem": (
        KEY, "numero_da_proposta_pcdp", "situacao", "viagem_urgente", "codigo_do_orgao_superior",
        "nome_do_orgao_superior", "cpf_viajante", "nome", "cargo", "funcao",
        "periodo_data_de_inicio", "periodo_data_de_fim", "destinos", "motivo", "valor_diarias",
        "valor_passagens", "valor_devolucao", "valor_outros_gastos",
    ),
    "raw_trecho": (
        KEY, "sequencia_trecho", "origem_data", "origem_uf", "origem_cidade", "destino_data",
        "destino_uf", "destino_cidade", "meio_de_transporte", "numero_diarias",
    ),
    "raw_pagamento": (
        KEY, "numero_da_proposta_pcdp", "nome_do_orgao_pagador", "nome_da_unidade_gestora_pagadora",
        "tipo_de_pagamento", "valor",
    ),
    "raw_passagem": (
        KEY, "meio_de_transporte", "pais_origem_ida", "uf_origem_ida", "cidade_origem_ida",
        "pais_destino_ida", "uf_destino_ida", "cidade_destino_ida", "valor_da_passagem",
        "taxa_de_servico", "data_da_emissao_compra",
    ),
}

RAW_TABLES = ("raw_viagem", "raw_trecho", "raw_pagamento", "raw_passagem")

# The file name suffix of a delivery file and the raw table it feeds.
FILE_SUFFIX_TABLE = {
    "_Viagem.csv": "raw_viagem",
    "_Trecho.csv": "raw_trecho",
    "_Pagamento.csv": "raw_pagamento",
    "_Passagem.csv": "raw_passagem",
}

# Silver table fed by each raw table.
SILVER_OF_RAW = {
    "raw_viagem": "silver_viagem",
    "raw_pagamento": "silver_pagamento",
    "raw_trecho": "silver_trecho",
    "raw_passagem": "silver_passagem",
}

# Raw trip columns and the silver names they take, in silver order.
TRIP_RENAMES = (
    (KEY, "id_viagem"),
    ("numero_da_proposta_pcdp", "num_proposta"),
    ("situacao", "situacao"),
    ("viagem_urgente", "viagem_urgente"),
    ("codigo_do_orgao_superior", "cod_orgao_superior"),
    ("nome_do_orgao_superior", "nome_orgao_superior"),
    ("nome", "nome_viajante"),
    ("cargo", "cargo"),
    ("periodo_data_de_inicio", "data_inicio"),
    ("periodo_data_de_fim", "data_fim"),
    ("destinos", "destinos"),
    ("motivo", "motivo"),
    ("valor_diarias", "valor_diarias"),
    ("valor_passagens", "valor_passagens"),
    ("valor_devolucao", "valor_devolucao"),
    ("valor_outros_gastos", "valor_outros_gastos"),
)

TRIP_AMOUNTS = ("valor_diarias", "valor_passagens", "valor_devolucao", "valor_outros_gastos")

SILVER_TRIP_COLUMNS = tuple(new for _, new in TRIP_RENAMES) + ("duracao_dias", "valor_total")

# Gold table written by each gold query.
GOLD_TABLES = {
    "gold_top5_agencies": "gold_top5_orgaos",
    "gold_top3_destinations": "gold_top3_destinos",
    "gold_longest_trip": "gold_maior_viagem",
    "gold_top_payment_type": "gold_tipo_pagamento",
    "gold_top_transport_mode": "gold_meio_transporte",
    "gold_top_destination_state": "gold_uf_destino",
    "gold_top_spending_agency": "gold_orgao_maior_gasto",
}

# Declared (constrained) silver schemas: column -> type, strings with their maximum length.
DECLARED_SILVER = {
    "silver_viagem": (
        ("id_viagem", "varchar(20)"), ("num_proposta", "varchar(20)"), ("situacao", "varchar(50)"),
        ("viagem_urgente", "varchar(5)"), ("cod_orgao_superior", "varchar(20)"),
        ("nome_orgao_superior", "varchar(255)"), ("nome_viajante", "varchar(255)"),
        ("cargo", "varchar(255)"), ("data_inicio", "date"), ("data_fim", "date"),
        ("destinos", "varchar(4000)"), ("motivo", "varchar(4000)"),
        ("valor_diarias", "decimal(10,2)"), ("valor_passagens", "decimal(10,2)"),
        ("valor_devolucao", "decimal(10,2)"), ("valor_outros_gastos", "decimal(10,2)"),
        ("valor_total", "decimal(12,2)"), ("duracao_dias", "int"),
    ),
    "silver_passagem": (
        ("id_passagem", "int"), ("id_viagem", "varchar(20)"), ("meio_transporte", "varchar(50)"),
        ("pais_origem_ida", "varchar(60)"), ("uf_origem_ida", "varchar(40)"),
        ("cidade_origem_ida", "varchar(80)"), ("pais_destino_ida", "varchar(60)"),
        ("uf_destino_ida", "varchar(40)"), ("cidade_destino_ida", "varchar(80)"),
        ("valor_passagem", "decimal(10,2)"), ("taxa_servico", "decimal(10,2)"),
        ("data_emissao", "date"),
    ),
    "silver_pagamento": (
        ("id_pagamento", "int"), ("id_viagem", "varchar(20)"), ("num_proposta", "varchar(20)"),
        ("nome_orgao_pagador", "varchar(255)"), ("nome_ug_pagadora", "varchar(255)"),
        ("tipo_pagamento", "varchar(50)"), ("valor", "decimal(10,2)"),
    ),
    "silver_trecho": (
        ("id_trecho", "int"), ("id_viagem", "varchar(20)"), ("sequencia_trecho", "int"),
        ("origem_data", "date"), ("origem_uf", "varchar(40)"), ("origem_cidade", "varchar(80)"),
        ("destino_data", "date"), ("destino_uf", "varchar(40)"), ("destino_cidade", "varchar(80)"),
        ("meio_transporte", "varchar(50)"), ("numero_diarias", "decimal(10,2)"),
    ),
}

# Raw column that feeds each declared silver column (None: generated or derived).
DECLARED_SOURCES = {
    "silver_passagem": {
        "id_viagem": KEY, "meio_transporte": "meio_de_transporte",
        "pais_origem_ida": "pais_origem_ida", "uf_origem_ida": "uf_origem_ida",
        "cidade_origem_ida": "cidade_origem_ida", "pais_destino_ida": "pais_destino_ida",
        "uf_destino_ida": "uf_destino_ida", "cidade_destino_ida": "cidade_destino_ida",
        "valor_passagem": "valor_da_passagem", "taxa_servico": "taxa_de_servico",
        "data_emissao": "data_da_emissao_compra",
    },
    "silver_pagamento": {
        "id_viagem": KEY, "num_proposta": "numero_da_proposta_pcdp",
        "nome_orgao_pagador": "nome_do_orgao_pagador",
        "nome_ug_pagadora": "nome_da_unidade_gestora_pagadora",
        "tipo_pagamento": "tipo_de_pagamento", "valor": "valor",
    },
    "silver_trecho": {
        "id_viagem": KEY, "sequencia_trecho": "sequencia_trecho", "origem_data": "origem_data",
        "origem_uf": "origem_uf", "origem_cidade": "origem_cidade", "destino_data": "destino_data",
        "destino_uf": "destino_uf", "destino_cidade": "destino_cidade",
        "meio_transporte": "meio_de_transporte", "numero_diarias": "numero_diarias",
    },
}
