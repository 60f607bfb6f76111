"""DataFrame operators for images, audio tracks, text detections and face detections."""
