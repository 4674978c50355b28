WITH spellings AS (
    SELECT
        formatted_address,
        array_to_string([
            coalesce(
                MAP {'street': 'st', 'avenue': 'ave', 'road': 'rd', 'drive': 'dr', 'lane': 'ln', 'court': 'ct'}[word],
                word
            )
            FOR word IN regexp_extract_all(nfc_normalize(lower(formatted_address)), '[\pL\pM\p{Nd}]+')
        ], ' ') AS address_key,
        count(*) AS record_count
    FROM property_records
    GROUP BY formatted_address
)
SELECT
    *,
    first(formatted_address) OVER (PARTITION BY address_key ORDER BY record_count DESC, formatted_address)
        AS preferred_address
FROM spellings
WHERE address_key <> ''
QUALIFY count(*) OVER (PARTITION BY address_key) > 1
