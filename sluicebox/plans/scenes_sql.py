"""DuckDB reference queries for OCR text cleaning and video face labelling."""

RECOGNIZED_TEXT = r"""
SELECT doc_id, array_to_string(regexp_extract_all(coalesce(text, ''), '[\p{L}\p{N}_''"!?.,]+'), ' ') AS clean_text,
       'Text Recognized: ' || clean_text AS line
FROM documents"""

VIDEO_FACES = r"""
WITH faces AS (
    SELECT file_path, generate_subscripts(faces, 1) AS face_no, unnest(faces, max_depth := 2) FROM media_files
), vectors AS MATERIALIZED (
    SELECT file_path, face_no, embedding::DOUBLE[] AS vector FROM faces
    WHERE len(embedding) = 128 AND list_count(embedding) = 128
), matches AS (
    SELECT probe.file_path, probe.face_no,
           first(known.file_path[9:] ORDER BY list_distance(probe.vector, known.vector), known.file_path) AS name
    FROM vectors probe JOIN vectors known ON list_distance(probe.vector, known.vector) <= 0.6
    WHERE regexp_full_match(known.file_path, 'gallery/[^/]+') AND known.face_no = 1 GROUP BY ALL
), labels AS (
    SELECT file_path, list(coalesce(name, 'Unknown') ORDER BY face_no) AS names,
           list([5 * x1, 5 * y1, 5 * x2, 5 * y2] ORDER BY face_no) AS boxes
    FROM faces LEFT JOIN matches USING (file_path, face_no) GROUP BY ALL
), frames AS (
    SELECT file_path, split_part(file_path, '/', 2) AS clip, try_cast(split_part(file_path, '/', 3) AS INT) AS frame_no
    FROM media_files WHERE regexp_full_match(file_path, 'video/[^/]+/\d{6}')
), examined AS (
    FROM frames LEFT JOIN labels USING (file_path) WHERE frame_no = 1 OR frame_no % 5 = 0
)
SELECT frames.clip, frames.frame_no, examined.frame_no AS source_frame, coalesce(names, []) AS names,
       coalesce(boxes, []) AS boxes
FROM frames ASOF LEFT JOIN examined ON frames.clip = examined.clip AND frames.frame_no >= examined.frame_no"""
