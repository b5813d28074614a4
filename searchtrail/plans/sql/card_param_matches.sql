SELECT DISTINCT session_id, seq, field_code AS field, variant
FROM card_values
JOIN (VALUES ('latin', 'ACC_45616'), ('cyrillic', 'АСС_45616')) v(variant, spelling)
  ON contains(field_value, spelling)
WHERE field_code IN ('$0', '$134')
