-- The reports with personal data as JSON, from which null fields are cut, and what their ids are hashed from.
SELECT
    transcript_key,
    audio_key,
    replace(regexp_replace(COLUMNS(['report', 'subject'])::VARCHAR, '"\w+":null,?', '', 'g'), ',}', '}')
FROM (
    SELECT
        transcript_key,
        audio_key,
        to_json({
            'message': message,
            'containsPII': contains_pii,
            'redactOriginalAudio': redact_original_audio,
            'audioUri': audio_uri,
            'transcriptUri': transcript_uri,
            'transcriptText': transcript_text,
            'piiDetections': pii_detections
        }) AS report,
        to_json(struct_pack(transcript_key, transcript_text, pii_detections)) AS subject
    FROM analyze_transcript_store
    WHERE status = 'PII'
)
