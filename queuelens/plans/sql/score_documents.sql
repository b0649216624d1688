SELECT doc_id, CAST(coalesce(length(text), 0) AS DOUBLE) AS result FROM documents
